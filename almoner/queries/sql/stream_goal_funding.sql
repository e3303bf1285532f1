-- uses: goal_entries
SELECT year_clean, sdg_goal, coalesce(sum(money), 0)::DOUBLE AS funding, count(*) AS grant_count
FROM goal_entries WHERE year_clean IS NOT NULL GROUP BY ALL
