-- uses: grants_with_goals
WITH sets AS (
    SELECT assigned, count(*) AS grants FROM grants_with_goals WHERE assigned <> [] GROUP BY ALL
), singles AS (
    SELECT goal, sum(grants) / (SELECT sum(grants) FROM sets) AS support
    FROM (SELECT unnest(assigned) AS goal, grants FROM sets) GROUP BY goal
), bundles AS (
    SELECT [a.goal, b.goal] AS bundle, a.support * b.support AS chance FROM singles a JOIN singles b ON a.goal < b.goal
    UNION ALL
    SELECT [a.goal, b.goal, c.goal], a.support * b.support * c.support
    FROM singles a JOIN singles b ON a.goal < b.goal JOIN singles c ON b.goal < c.goal
), counted AS (
    SELECT bundle, chance, sum(grants)::BIGINT AS grant_count, (SELECT sum(grants) FROM sets) AS total
    FROM bundles JOIN sets ON list_has_all(assigned, bundle) GROUP BY bundle, chance
)
SELECT array_to_string(bundle, ';') AS goals, len(bundle)::INT AS goal_count, grant_count,
    grant_count / total AS support, support / chance AS lift
FROM counted WHERE grant_count * 200 >= total
