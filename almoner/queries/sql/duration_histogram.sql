-- uses: cleaned_grants
SELECT duration_years, count(*) AS grant_count
FROM cleaned_grants WHERE duration_years IS NOT NULL GROUP BY ALL ORDER BY duration_years LIMIT 15
