-- uses: parsed_grants
SELECT target[1] AS token, if(target[2] IS NULL, 'not_a_number', 'out_of_range') AS reason,
    count(*) AS grant_count, count(*) FILTER (goalless) AS goalless_count
FROM (
    SELECT parsed.declared = [] AS goalless,
        unnest(list_distinct(list_zip(parsed.targets, parsed.target_numbers))) AS target
    FROM parsed_grants
)
WHERE target[1] <> '' AND (target[2] IS NULL OR target[2] < 1 OR target[2] >= 18)
GROUP BY ALL
