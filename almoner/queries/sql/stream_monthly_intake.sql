-- uses: parsed_grants
SELECT date_trunc('month', reported_at)::DATE AS month_start, parsed.labels[3] AS region_macro, count(*) AS grant_count,
    coalesce(sum(parsed.amount::VARCHAR::DECIMAL(36, 10)), 0)::DOUBLE AS funding
FROM (SELECT DISTINCT * FROM parsed_grants) WHERE reported_at IS NOT NULL GROUP BY 1, 2
