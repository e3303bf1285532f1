-- uses: adequacy_totals, build_adequacy_index
SELECT c.year_clean, c.country, codes.country_iso3, s.sector_description,
    c.funding * s.funding / g.funding AS expected_funding, coalesce(cell.cs_funding, 0) AS cs_funding,
    cell.cs_funding IS NULL AS unfunded, g.funding AS g_funding
FROM adequacy_totals c
JOIN (SELECT DISTINCT * FROM country_codes WHERE country_iso3 IS NOT NULL) codes ON codes.country = c.country
JOIN adequacy_totals s ON s.year_clean = c.year_clean AND s.level = 'sector'
JOIN adequacy_totals g ON g.year_clean = c.year_clean AND g.level = 'year'
LEFT JOIN build_adequacy_index cell
    ON cell.year_clean = c.year_clean AND cell.country = c.country AND cell.sector_description = s.sector_description
WHERE least(c.funding, s.funding, g.funding) > 0
