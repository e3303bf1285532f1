-- uses: build_adequacy_index
SELECT * FROM (
    SELECT count(*) AS cell_count, count(*) - count(fai_score) AS null_cells,
        count(*) FILTER (fai_score <= 0.5) AS under_served, count(*) FILTER (fai_score > 1) AS over_served,
        median(fai_score) AS median_fai
    FROM build_adequacy_index
) LEFT JOIN (
    SELECT burden_score AS max_burden, year_clean AS max_year, country AS max_country, sector_description AS max_sector
    FROM build_adequacy_index WHERE burden_score IS NOT NULL
    ORDER BY max_burden DESC, max_year, max_country, max_sector LIMIT 1
) ON true
