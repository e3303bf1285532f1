-- uses: cleaned_grants
SELECT row_id, year_clean, region_macro, country, sector_description, organization_name, usd_disbursements_defl
FROM cleaned_grants
WHERE year_clean IN (2021, 2022, 2023)
    AND region_macro IN ('Kessamar', 'Thalune', 'Veldara')
    AND sector_description IN ('Clinics and Care', 'Schooling', 'Civic Life')
