-- uses: cleaned_grants
SELECT organization_name, coalesce(sum(money), 0)::DOUBLE AS funding, count(*) AS grant_count
FROM cleaned_grants WHERE organization_name IS NOT NULL GROUP BY ALL
