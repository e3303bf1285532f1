-- uses: goal_entries, named_goals
SELECT sdg_goal, sdg_goal_name, coalesce(sum(money), 0)::DOUBLE AS funding, count(assigned) AS grant_count,
    count(DISTINCT organization_name) AS donor_count
FROM named_goals LEFT JOIN goal_entries USING (sdg_goal) GROUP BY ALL
