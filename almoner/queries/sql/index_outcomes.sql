-- uses: coded_grants
SELECT *, CASE
    WHEN is_nda_aggregate THEN 'pooled'
    WHEN year_clean IS NULL THEN 'no_year'
    WHEN country IS NULL THEN 'no_country'
    WHEN sector_description IS NULL THEN 'no_sector'
    WHEN money IS NULL THEN 'no_amount'
    WHEN regexp_matches(lower(country), 'regional|unspecified|global|bilateral|ex-yugoslavia|;') THEN 'excluded_label'
    WHEN country_iso3 IS NULL THEN 'no_code'
    ELSE 'indexed'
END AS outcome, outcome IN ('indexed', 'no_code') AS eligible
FROM coded_grants
