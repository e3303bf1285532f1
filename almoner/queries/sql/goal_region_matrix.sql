-- uses: goal_entries
SELECT sdg_goal, region_macro, coalesce(sum(money), 0)::DOUBLE AS funding, count(*) AS grant_count,
    funding / nullif(sum(coalesce(sum(money), 0)) OVER (PARTITION BY sdg_goal), 0)::DOUBLE AS goal_share
FROM goal_entries GROUP BY sdg_goal, region_macro
