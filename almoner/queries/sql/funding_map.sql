-- uses: coded_grants
SELECT country_iso3, coalesce(sum(money), 0)::DOUBLE AS funding, count(*) AS grant_count,
    count(DISTINCT organization_name) AS donor_count
FROM coded_grants WHERE country_iso3 IS NOT NULL GROUP BY ALL
