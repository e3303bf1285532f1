-- uses: cleaned_grants
SELECT row_id, year, is_nda_aggregate, year_clean FROM cleaned_grants
