-- uses: goal_indicators
SELECT * EXCLUDE (goal_key)
FROM grants_raw JOIN goal_indicators ON goal_key IS NOT DISTINCT FROM [sdg_focus, subsector, sector]
