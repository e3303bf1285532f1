-- uses: grants_with_goals
SELECT year_clean, goal::INT AS sdg_goal,
    fsum(if(list_contains(assigned, goal), usd_disbursements_defl / len(assigned), 0)) AS allocated_funding,
    CASE WHEN sum(money) > 0 THEN allocated_funding / sum(money)::DOUBLE END AS year_share,
    17 * year_share AS parity_ratio
FROM grants_with_goals, range(1, 18) goals(goal)
WHERE year_clean IS NOT NULL AND money IS NOT NULL AND assigned <> []
GROUP BY year_clean, goal
