-- uses: cleaned_grants, goal_sets
SELECT * EXCLUDE (goal_key)
FROM cleaned_grants JOIN goal_sets ON goal_key IS NOT DISTINCT FROM [sdg_focus, subsector, sector]
