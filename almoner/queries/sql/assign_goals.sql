-- uses: grants_with_goals
SELECT row_id, sdg_focus, subsector, sector,
    coalesce(array_to_string(parsed.declared, ';'), '') AS declared_goals,
    coalesce(array_to_string(inferred, ';'), '') AS inferred_goals,
    coalesce(array_to_string(assigned, ';'), '') AS sdg_goals
FROM grants_with_goals
