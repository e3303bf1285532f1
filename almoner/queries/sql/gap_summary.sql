-- uses: scored_grants
SELECT count(commitment_gap) AS gap_rows, count(*) FILTER (commitment_gap > 0) AS under_delivered,
    count(*) FILTER (commitment_gap < 0) AS over_delivered, count(*) FILTER (commitment_gap = 0) AS exact_match,
    round_even(1000 * gap_rows / nullif(count(*), 0), 0) / 10 AS gap_pct
FROM scored_grants
