-- uses: coded_grants
SELECT
    if(grouping(year_clean) = 0, 'y', '-') || if(grouping(region_macro) = 0, 'r', '-')
        || if(grouping(sector_description) = 0, 's', '-')
        || if(grouping(organization_name) = 0, 'd', '-') AS grouped_by,
    year_clean, region_macro, sector_description, organization_name,
    coalesce(sum(money), 0)::DOUBLE AS funding, count(*) AS grant_count, count(DISTINCT country_iso3) AS country_count
FROM coded_grants GROUP BY CUBE (year_clean, region_macro, sector_description, organization_name)
