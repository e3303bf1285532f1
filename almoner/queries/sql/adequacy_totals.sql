-- uses: index_outcomes
SELECT 'country' AS level, year_clean, country, NULL AS sector_description,
    sum(money)::DOUBLE AS funding, count(*) AS grant_count
FROM index_outcomes WHERE eligible GROUP BY year_clean, country
UNION ALL
SELECT 'sector', year_clean, NULL, sector_description, sum(money)::DOUBLE, count(*)
FROM index_outcomes WHERE eligible GROUP BY year_clean, sector_description
UNION ALL
SELECT 'year', year_clean, NULL, NULL, sum(money)::DOUBLE, count(*)
FROM index_outcomes WHERE eligible GROUP BY year_clean
