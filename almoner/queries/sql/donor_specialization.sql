-- uses: cleaned_grants
SELECT year_clean, organization_name, subsector_description, sum(money)::DOUBLE AS cell_funding,
    (sum(sum(money)) OVER (PARTITION BY year_clean, organization_name))::DOUBLE AS donor_funding,
    (sum(sum(money)) OVER (PARTITION BY year_clean, subsector_description))::DOUBLE AS subsector_funding,
    (sum(sum(money)) OVER (PARTITION BY year_clean))::DOUBLE AS year_funding,
    CASE WHEN least(donor_funding, subsector_funding, year_funding) > 0
        THEN (cell_funding / subsector_funding) / (donor_funding / year_funding) END AS specialization
FROM cleaned_grants
WHERE year_clean IS NOT NULL AND organization_name IS NOT NULL AND subsector_description IS NOT NULL
    AND money IS NOT NULL
GROUP BY year_clean, organization_name, subsector_description
