-- uses: grants_with_goals
SELECT *, unnest(assigned) AS sdg_goal FROM grants_with_goals
