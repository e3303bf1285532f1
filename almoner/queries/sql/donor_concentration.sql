-- uses: coded_grants
WITH givers AS (
    SELECT year_clean, country_iso3, organization_name, sum(money) AS paid,
        sum(paid) OVER (PARTITION BY year_clean, country_iso3) AS total,
        sum(paid) OVER largest_first AS so_far, row_number() OVER largest_first AS place
    FROM coded_grants WHERE year_clean IS NOT NULL AND country_iso3 IS NOT NULL AND organization_name IS NOT NULL
    GROUP BY year_clean, country_iso3, organization_name HAVING paid > 0
    WINDOW largest_first AS (PARTITION BY year_clean, country_iso3 ORDER BY paid DESC, organization_name)
)
SELECT year_clean, country_iso3, count(*) AS donor_count, sum(paid)::DOUBLE AS funding,
    fsum((paid::DOUBLE / total::DOUBLE) ** 2) AS concentration, arg_min(organization_name, place) AS top_donor,
    max(paid)::DOUBLE / funding AS top_share, min(place) FILTER (so_far >= total - so_far) AS donors_for_half
FROM givers GROUP BY year_clean, country_iso3
