-- uses: cleaned_grants
SELECT row_id, organization_name, sector_description, usd_disbursements_defl,
    quantile_cont(usd_disbursements_defl, 0.25) OVER sectors AS q1,
    quantile_cont(usd_disbursements_defl, 0.75) OVER sectors AS q3,
    CASE WHEN usd_disbursements_defl > q3 * pow(q3 / q1, 1.5) THEN 'high'
        WHEN usd_disbursements_defl < q1 / pow(q3 / q1, 1.5) THEN 'low' END AS side
FROM cleaned_grants WHERE sector_description IS NOT NULL AND usd_disbursements_defl > 0
WINDOW sectors AS (PARTITION BY sector_description)
QUALIFY side IS NOT NULL
