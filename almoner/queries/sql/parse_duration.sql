-- uses: cleaned_grants
SELECT row_id, expected_duration, duration_years FROM cleaned_grants
