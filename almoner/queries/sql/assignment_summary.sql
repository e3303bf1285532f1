-- uses: grants_with_goals
SELECT count(*) AS total_rows, count(sdg_focus) AS declared_rows,
    count(*) FILTER (sdg_focus IS NULL AND assigned <> []) AS inferred_rows,
    total_rows - declared_rows - inferred_rows AS unassignable_rows,
    declared_rows + inferred_rows AS covered_rows,
    count(*) FILTER (assigned = []) AS no_goal_rows
FROM grants_with_goals
