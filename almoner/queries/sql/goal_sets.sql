-- uses: parsed_grants
-- The inferred and final goals of each combination of targets and codes that occurs.
SELECT DISTINCT
    [sdg_focus, subsector, sector] AS goal_key,
    list_sort(list_intersect(coalesce(narrow.goals, broad.goals, []), range(1, 18)::INT[])) AS inferred,
    CASE WHEN parsed.undeclared THEN inferred ELSE parsed.declared END AS assigned
FROM parsed_grants
LEFT JOIN subsector_goals narrow ON narrow.code = parsed.subsector
LEFT JOIN sector_goals broad ON broad.code = parsed.sector
