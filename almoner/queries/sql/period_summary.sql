-- uses: cleaned_grants
SELECT count(*) FILTER (is_nda_aggregate) AS pooled_rows, count(*) - pooled_rows AS regular_rows,
    regular_rows - count(year_clean) AS no_year_rows, min(year_clean) AS first_year, max(year_clean) AS last_year
FROM cleaned_grants
