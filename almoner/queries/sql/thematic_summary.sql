-- uses: scored_grants
SELECT count(thematic_score) AS scored_rows, count(*) - scored_rows AS unscored_rows,
    count(*) FILTER (thematic_score = 0) AS zero_rows, count(*) FILTER (thematic_score = 1) AS perfect_rows,
    round_even(1000 * scored_rows / nullif(count(*), 0), 0) / 10 AS scored_pct, favg(thematic_score) AS mean_score
FROM scored_grants
