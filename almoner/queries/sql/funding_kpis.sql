-- uses: coded_grants, goal_entries
SELECT coalesce(sum(money), 0)::DOUBLE AS funding, count(*) AS grant_count,
    count(DISTINCT organization_name) AS donor_count,
    count(DISTINCT country) AS country_label_count, count(DISTINCT country_iso3) AS country_code_count,
    (SELECT count(DISTINCT sdg_goal) FROM goal_entries) AS goal_count,
    min(year_clean) AS first_year, max(year_clean) AS last_year
FROM coded_grants
