-- uses: index_outcomes, goal_sets
WITH entries AS (
    SELECT *, unnest(assigned) AS sdg_goal
    FROM index_outcomes JOIN goal_sets ON goal_key IS NOT DISTINCT FROM [sdg_focus, subsector, sector]
    WHERE eligible
)
SELECT year_clean, country, country_iso3, sdg_goal, sum(money)::DOUBLE AS cell_funding,
    (sum(sum(money)) OVER (PARTITION BY year_clean, country))::DOUBLE AS country_funding,
    (sum(sum(money)) OVER (PARTITION BY year_clean, sdg_goal))::DOUBLE AS goal_funding,
    (sum(sum(money)) OVER (PARTITION BY year_clean))::DOUBLE AS year_funding,
    CASE WHEN least(country_funding, goal_funding, year_funding) > 0
        THEN (cell_funding / goal_funding) / (country_funding / year_funding) END AS adequacy,
    count(*) AS grant_count
FROM entries GROUP BY year_clean, country, country_iso3, sdg_goal
QUALIFY country_iso3 IS NOT NULL
