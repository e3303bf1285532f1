-- uses: cleaned_grants, goal_entries, build_adequacy_index
SELECT 'tagged' AS table_name, count(*) AS row_count, 49 AS column_count, coalesce(sum(money), 0)::DOUBLE AS funding
FROM cleaned_grants
UNION ALL SELECT 'main', count(*), 50, coalesce(sum(money), 0)::DOUBLE FROM cleaned_grants
UNION ALL SELECT 'goal_long', count(*), 14, coalesce(sum(money), 0)::DOUBLE FROM goal_entries
UNION ALL SELECT 'adequacy', count(*), 13, coalesce(sum(cs_funding::DECIMAL(36, 10)), 0)::DOUBLE
    FROM build_adequacy_index
UNION ALL SELECT 'timeline', count(*), 3, NULL FROM timeline_events
