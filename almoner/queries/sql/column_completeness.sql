-- uses: enrich_main_table
WITH counts AS (
    SELECT count(*) AS total, count(COLUMNS(['sdg_focus', 'usd_disbursements_defl', 'usd_commitment_defl',
        'duration_years', 'country_iso3', 'thematic_score', 'commitment_gap']))
    FROM enrich_main_table
)
SELECT column_name, filled_count, total - filled_count AS null_count,
    round_even(1000 * filled_count / nullif(total, 0), 0) / 10 AS filled_pct,
    round_even(1000 * null_count / nullif(total, 0), 0) / 10 AS null_pct
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (total)) INTO NAME column_name VALUE filled_count)
