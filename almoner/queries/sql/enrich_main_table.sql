-- uses: scored_grants, goal_indicators
SELECT
    * EXCLUDE (row_id, additional_info, channel_code, sector, subsector, parsed, money, goal_key,
               duration_years, is_nda_aggregate, year_clean, country_iso3, thematic_score, commitment_gap),
    duration_years, is_nda_aggregate, year_clean, country_iso3, thematic_score, commitment_gap
FROM scored_grants
JOIN goal_indicators ON goal_key IS NOT DISTINCT FROM [sdg_focus, subsector, sector]
LEFT JOIN (SELECT DISTINCT * FROM country_codes) USING (country)
