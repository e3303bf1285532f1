-- uses: cleaned_grants
SELECT organization_name, country, coalesce(sum(money), 0)::DOUBLE AS funding, count(*) AS grant_count
FROM cleaned_grants WHERE organization_name IS NOT NULL AND country IS NOT NULL GROUP BY ALL
