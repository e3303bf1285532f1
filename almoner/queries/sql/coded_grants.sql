-- uses: cleaned_grants
SELECT g.*, c.country_iso3
FROM cleaned_grants g LEFT JOIN (SELECT DISTINCT * FROM country_codes) c USING (country)
