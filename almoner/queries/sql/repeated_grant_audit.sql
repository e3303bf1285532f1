WITH numbered AS (
    SELECT row_id, row_number() OVER (PARTITION BY grants_raw) AS copy,
        CASE WHEN isfinite(usd_disbursements_defl) THEN usd_disbursements_defl::VARCHAR::DECIMAL(36, 10) END AS money
    FROM grants_raw WHERE row_id IS NOT NULL
)
SELECT row_id, count(*) AS row_count, count(*) FILTER (copy = 1) AS distinct_rows,
    coalesce(sum(money), 0)::DOUBLE AS funding, coalesce(sum(money) FILTER (copy > 1), 0)::DOUBLE AS surplus_funding
FROM numbered GROUP BY row_id HAVING count(*) > 1
