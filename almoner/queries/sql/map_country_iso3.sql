-- uses: coded_grants
SELECT row_id, country, country_iso3 FROM coded_grants
