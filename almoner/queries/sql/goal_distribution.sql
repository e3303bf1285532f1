-- uses: goal_entries, named_goals
SELECT sdg_goal, sdg_goal_name, count(assigned) AS grant_count,
    round_even(1000 * grant_count / nullif((SELECT count(*) FROM grants_raw), 0), 0) / 10 AS grant_pct
FROM named_goals LEFT JOIN goal_entries USING (sdg_goal)
GROUP BY sdg_goal, sdg_goal_name
