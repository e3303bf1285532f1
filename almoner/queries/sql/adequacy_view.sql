-- uses: build_adequacy_index
SELECT year_clean, country, country_iso3, sector_description, fai_score, burden_score, cs_funding, grant_count,
    CASE WHEN fai_score <= 0.5 THEN 'under_served' WHEN fai_score > 1 THEN 'over_served' ELSE 'between' END AS band
FROM build_adequacy_index
WHERE year_clean = 2023 AND sector_description = 'Clinics and Care' AND fai_score IS NOT NULL
