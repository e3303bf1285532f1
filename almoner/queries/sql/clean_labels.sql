-- uses: cleaned_grants
SELECT row_id, organization_name, donor_country, region_macro, region, country, sector_description,
    subsector_description, channel_name
FROM cleaned_grants
