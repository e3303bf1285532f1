-- uses: goal_entries, named_goals
SELECT sdg_goal, sdg_goal_name, row_id, year_clean, is_nda_aggregate, region_macro, region, country,
    sector_description, subsector_description, organization_name, donor_country, usd_disbursements_defl, type_of_flow
FROM goal_entries JOIN named_goals USING (sdg_goal)
