-- uses: coded_grants
WITH ties AS (
    SELECT country_iso3, organization_name, year_clean, coalesce(sum(money), 0) AS paid,
        list(year_clean::BIGINT) OVER (PARTITION BY country_iso3, organization_name) AS years
    FROM coded_grants WHERE country_iso3 IS NOT NULL AND organization_name IS NOT NULL AND year_clean IS NOT NULL
    GROUP BY country_iso3, organization_name, year_clean
), counted AS (
    SELECT country_iso3, year_clean, count(*) FILTER (year_clean = list_min(years)) AS new_donors,
        count(*) FILTER (year_clean::BIGINT - 1 IN years) AS staying_donors,
        count(*) - new_donors - staying_donors AS returning_donors,
        count(*) FILTER (year_clean::BIGINT + 1 NOT IN years) AS leaving_donors,
        sum(paid)::DOUBLE AS funding,
        coalesce(sum(paid) FILTER (year_clean::BIGINT + 1 NOT IN years), 0)::DOUBLE AS leaving_funding
    FROM ties GROUP BY country_iso3, year_clean
)
SELECT * REPLACE (
    if(year_clean > (SELECT min(year_clean) FROM ties), new_donors, NULL) AS new_donors,
    if(year_clean::BIGINT + 1 IN (SELECT year_clean FROM ties), leaving_donors, NULL) AS leaving_donors,
    if(year_clean::BIGINT + 1 IN (SELECT year_clean FROM ties), leaving_funding, NULL) AS leaving_funding
) FROM counted
