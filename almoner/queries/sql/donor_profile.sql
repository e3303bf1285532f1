-- uses: coded_grants
SELECT organization_name, coalesce(sum(money), 0)::DOUBLE AS funding, count(*) AS grant_count,
    count(DISTINCT country_iso3) AS country_count, count(DISTINCT sector_description) AS sector_count,
    min(year_clean) AS first_year, max(year_clean) AS last_year, median(usd_disbursements_defl) AS median_grant,
    (
        SELECT own.donor_country FROM coded_grants own
        WHERE own.organization_name = donor.organization_name AND own.donor_country IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    ) AS donor_country,
    (
        SELECT own.sector_description FROM coded_grants own
        WHERE own.organization_name = donor.organization_name AND own.sector_description IS NOT NULL
        GROUP BY 1 ORDER BY coalesce(sum(own.money), 0) DESC, 1 LIMIT 1
    ) AS top_sector
FROM coded_grants donor WHERE organization_name IS NOT NULL GROUP BY organization_name
