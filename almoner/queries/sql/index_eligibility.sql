-- uses: index_outcomes
SELECT outcome, count(*) AS grant_count, coalesce(sum(money), 0)::DOUBLE AS funding FROM index_outcomes GROUP BY ALL
