SELECT 'subsector_goals' AS table_name, (SELECT count(*) FROM subsector_goals) AS entry_count,
    count(*) AS distinct_entries, count(DISTINCT code) AS distinct_keys,
    count(*) FILTER (len(goals) = 0) AS blank_entries,
    count(*) FILTER (len([g FOR g IN goals IF g BETWEEN 1 AND 17]) < len(goals)) AS invalid_entries
FROM (SELECT DISTINCT * FROM subsector_goals)
UNION ALL
SELECT 'sector_goals', (SELECT count(*) FROM sector_goals), count(*), count(DISTINCT code),
    count(*) FILTER (len(goals) = 0),
    count(*) FILTER (len([g FOR g IN goals IF g BETWEEN 1 AND 17]) < len(goals))
FROM (SELECT DISTINCT * FROM sector_goals)
UNION ALL
SELECT 'goal_names', (SELECT count(*) FROM goal_names), count(*), count(DISTINCT sdg_goal),
    0,
    count(*) FILTER (sdg_goal IS NULL OR sdg_goal NOT BETWEEN 1 AND 17)
FROM (SELECT DISTINCT * FROM goal_names)
UNION ALL
SELECT 'country_codes', (SELECT count(*) FROM country_codes), count(*), count(DISTINCT country),
    count(*) FILTER (country_iso3 IS NULL),
    count(*) FILTER (NOT regexp_full_match(country_iso3, '[A-Z]{3}'))
FROM (SELECT DISTINCT * FROM country_codes)
UNION ALL
SELECT 'timeline_events', (SELECT count(*) FROM timeline_events), count(*), count(DISTINCT year),
    0,
    0
FROM (SELECT DISTINCT * FROM timeline_events)
