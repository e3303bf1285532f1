-- uses: cleaned_grants
SELECT organization_name, count(*) AS grant_count, count(*) FILTER (short) AS under_delivered,
    sum(promised)::DOUBLE AS committed, sum(money)::DOUBLE AS disbursed,
    coalesce(sum(promised - money) FILTER (short), 0)::DOUBLE AS outstanding,
    CASE WHEN committed > 0 THEN disbursed / committed END AS delivery_rate
FROM (
    SELECT *, usd_commitment_defl::VARCHAR::DECIMAL(36, 10) AS promised,
        usd_commitment_defl > usd_disbursements_defl AS short
    FROM cleaned_grants
)
WHERE organization_name IS NOT NULL AND short IS NOT NULL GROUP BY organization_name
