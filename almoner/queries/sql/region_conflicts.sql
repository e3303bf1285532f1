-- uses: coded_grants
WITH totals AS (
    SELECT country_iso3, region_macro, count(*) AS grant_count, coalesce(sum(money), 0)::DOUBLE AS funding
    FROM coded_grants WHERE region_macro IS NOT NULL GROUP BY ALL
), usual AS (
    SELECT DISTINCT ON (country_iso3) country_iso3, region_macro AS usual_region
    FROM totals ORDER BY grant_count DESC, region_macro
)
SELECT country_iso3, region_macro, usual_region, grant_count, funding
FROM totals JOIN usual USING (country_iso3) WHERE region_macro <> usual_region
