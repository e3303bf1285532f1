-- uses: parsed_grants
SELECT
    * REPLACE (
        parsed.labels[1] AS organization_name,
        parsed.labels[2] AS donor_country,
        parsed.labels[3] AS region_macro,
        parsed.labels[4] AS region,
        parsed.labels[5] AS country,
        parsed.labels[6] AS sector_description,
        parsed.labels[7] AS subsector_description,
        parsed.labels[8] AS channel_name,
        parsed.amount AS usd_disbursements_defl,
        parsed.commitment AS usd_commitment_defl
    ),
    CASE
        WHEN regexp_matches(parsed.duration, '^\d{4}[\t-\r\x{85}\p{Z}]*[-–][\t-\r\x{85}\p{Z}]*\d{4}')
            THEN nullif(greatest(regexp_extract(parsed.duration[5:], '\d{4}')::INT - parsed.duration[:4]::INT, -1), -1)
        WHEN regexp_matches(parsed.duration, '^\d+[\t-\r\x{85}\p{Z}]*year', 'i')
            THEN TRY_CAST(regexp_extract(parsed.duration, '\d+') AS INT)
        WHEN regexp_full_match(parsed.duration, '\d{4}') THEN 1
    END AS duration_years,
    parsed.year_text IS NOT DISTINCT FROM '2020-2023' AS is_nda_aggregate,
    TRY_CAST(trunc(parsed.year) AS INT) AS year_clean,
    parsed.amount::VARCHAR::DECIMAL(36, 10) AS money
FROM parsed_grants
