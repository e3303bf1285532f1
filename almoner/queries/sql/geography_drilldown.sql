-- uses: cleaned_grants
SELECT
    CASE grouping(region_macro, region, country)
        WHEN 7 THEN 'world' WHEN 3 THEN 'macro' WHEN 1 THEN 'region' ELSE 'country'
    END AS level,
    region_macro, region, country, coalesce(sum(money), 0)::DOUBLE AS funding, count(*) AS grant_count
FROM cleaned_grants GROUP BY ROLLUP (region_macro, region, country)
