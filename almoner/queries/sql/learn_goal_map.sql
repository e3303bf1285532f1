-- uses: parsed_grants
WITH declaring AS (
    SELECT parsed.subsector AS code, parsed.declared AS declared, count(*) OVER (PARTITION BY code) AS grant_count
    FROM parsed_grants WHERE parsed.subsector IS NOT NULL AND parsed.declared <> []
), kept AS (
    SELECT code, grant_count, goal, count(*) AS votes,
        row_number() OVER (PARTITION BY code ORDER BY votes DESC, goal) AS place
    FROM (SELECT *, unnest(declared) AS goal FROM declaring)
    GROUP BY code, grant_count, goal
    QUALIFY place = 1 OR (place <= 3 AND 2 * votes >= grant_count)
), mapped AS (
    SELECT code,
        coalesce(array_to_string(list_sort(list_intersect(goals, range(1, 18)::INT[])), ';'), '') AS mapped_goals
    FROM subsector_goals
)
SELECT code, grant_count, string_agg(goal, ';' ORDER BY goal) AS learned_goals, mapped_goals,
    learned_goals IS NOT DISTINCT FROM mapped_goals AS agrees
FROM kept LEFT JOIN mapped USING (code) GROUP BY code, grant_count, mapped_goals
