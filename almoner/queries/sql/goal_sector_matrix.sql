-- uses: goal_entries
SELECT sdg_goal, sector_description, coalesce(sum(money), 0)::DOUBLE AS funding, count(*) AS grant_count
FROM goal_entries GROUP BY ALL
