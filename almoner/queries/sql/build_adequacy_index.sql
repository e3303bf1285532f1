-- uses: index_outcomes, adequacy_totals
WITH cells AS (
    SELECT year_clean, country, country_iso3, sector_description, sum(money)::DOUBLE AS cs_funding, count(*) AS grants
    FROM index_outcomes WHERE outcome = 'indexed' GROUP BY ALL
), shares AS (
    SELECT cells.*, c.funding AS c_funding, s.funding AS s_funding, g.funding AS g_funding,
        cs_funding / nullif(s_funding, 0) AS country_sector_share,
        c_funding / nullif(g_funding, 0) AS country_total_share,
        CASE WHEN c_funding > 0 AND s_funding > 0 THEN country_sector_share / country_total_share END AS score
    FROM cells
    JOIN adequacy_totals c ON c.year_clean = cells.year_clean AND c.country = cells.country
    JOIN adequacy_totals s ON s.year_clean = cells.year_clean AND s.sector_description = cells.sector_description
    JOIN adequacy_totals g ON g.year_clean = cells.year_clean AND g.level = 'year'
)
SELECT * EXCLUDE (grants, score),
    round_even(score * 1e4, 0) / 1e4 AS fai_score,
    CASE WHEN score > 0 THEN round_even(1 / score * 1e4, 0) / 1e4 END AS burden_score,
    grants AS grant_count
FROM shares
