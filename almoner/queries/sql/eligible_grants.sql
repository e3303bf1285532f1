-- uses: index_outcomes
SELECT row_id, year_clean, country, country_iso3, sector_description, usd_disbursements_defl
FROM index_outcomes WHERE eligible
