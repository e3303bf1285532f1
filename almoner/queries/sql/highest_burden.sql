-- uses: build_adequacy_index
SELECT year_clean, (row_number() OVER heaviest_first)::INT AS position,
    country, country_iso3, sector_description, burden_score, fai_score, cs_funding, grant_count
FROM build_adequacy_index WHERE burden_score IS NOT NULL
WINDOW heaviest_first AS (PARTITION BY year_clean ORDER BY burden_score DESC, country, sector_description)
QUALIFY position <= 10
