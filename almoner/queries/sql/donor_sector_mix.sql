-- uses: cleaned_grants
SELECT organization_name, sector_description, coalesce(sum(money), 0)::DOUBLE AS funding, count(*) AS grant_count,
    funding / nullif(sum(coalesce(sum(money), 0)) OVER (PARTITION BY organization_name), 0)::DOUBLE AS donor_share
FROM cleaned_grants WHERE organization_name IS NOT NULL GROUP BY organization_name, sector_description
