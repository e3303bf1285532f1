-- uses: run_all_stages
SELECT outputs.table_name, stage, stage < 3 AS reused, row_count, funding
FROM (VALUES
    ('tagged', 1, 'tagged'), ('cleaned', 2, 'main'), ('goal_long', 2, 'goal_long'),
    ('main', 3, 'main'), ('timeline', 3, 'timeline'), ('adequacy', 4, 'adequacy')
) outputs(table_name, stage, figures_of)
JOIN run_all_stages ON run_all_stages.table_name = figures_of
