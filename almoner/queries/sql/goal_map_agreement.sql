-- uses: grants_with_goals
SELECT goal::INT AS sdg_goal,
    count(*) FILTER (goal IN parsed.declared AND goal IN inferred) AS both_count,
    count(*) FILTER (goal IN parsed.declared) - both_count AS declared_only,
    count(*) FILTER (goal IN inferred) - both_count AS inferred_only,
    both_count / nullif(both_count + inferred_only, 0) AS map_precision,
    both_count / nullif(both_count + declared_only, 0) AS map_recall
FROM range(1, 18) goals(goal) LEFT JOIN grants_with_goals ON parsed.declared <> []
GROUP BY goal
