-- uses: cleaned_grants
SELECT year_clean, marker,
    CASE WHEN value IS NULL THEN 'not_screened' WHEN value = 0 THEN 'none' WHEN value = 1 THEN 'significant'
        WHEN value = 2 THEN 'principal' ELSE 'out_of_range' END AS aim,
    count(*) AS grant_count, coalesce(sum(money), 0)::DOUBLE AS funding
FROM (
    SELECT year_clean, money, unnest(parsed.markers) AS value,
        unnest(['gender_marker', 'climate_change_mitigation', 'climate_change_adaptation', 'environment',
                'biodiversity', 'desertification', 'nutrition']) AS marker
    FROM cleaned_grants WHERE year_clean IS NOT NULL
) GROUP BY ALL
