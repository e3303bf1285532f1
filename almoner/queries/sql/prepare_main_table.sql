-- uses: cleaned_grants, goal_indicators
SELECT
    * EXCLUDE (row_id, additional_info, channel_code, sector, subsector, parsed, money, goal_key,
               duration_years, is_nda_aggregate, year_clean),
    duration_years, is_nda_aggregate, year_clean
FROM cleaned_grants JOIN goal_indicators ON goal_key IS NOT DISTINCT FROM [sdg_focus, subsector, sector]
