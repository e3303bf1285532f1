-- Every raw grant with the struct `parsed`, which holds its texts trimmed and read as numbers.
WITH trimmed AS (
    SELECT *, list_transform(
        [
            [year, usd_commitment_defl, subsector, sector],
            [gender_marker, climate_change_mitigation, climate_change_adaptation, environment, biodiversity,
             desertification, nutrition],
            coalesce(string_split(sdg_focus, ';'), []),
            [organization_name, donor_country, region_macro, region, country, sector_description,
             subsector_description, channel_name],
            [expected_duration, sdg_focus]
        ],
        lambda texts: [regexp_replace(t, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') FOR t IN texts]
    ) AS texts
    FROM grants_raw
), typed AS (
    SELECT *, list_transform(texts[1:3], lambda part: [
        CASE WHEN regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(t AS DOUBLE))
            THEN TRY_CAST(t AS DOUBLE) END
        FOR t IN part
    ]) AS numbers
    FROM trimmed
)
SELECT * EXCLUDE (texts, numbers), {
    year_text: texts[1][1],
    year: numbers[1][1],
    commitment: numbers[1][2],
    subsector: TRY_CAST(trunc(numbers[1][3]) AS BIGINT),
    sector: TRY_CAST(trunc(numbers[1][4]) AS BIGINT),
    markers: numbers[2],
    targets: texts[3],
    target_numbers: numbers[3],
    labels: [CASE WHEN t NOT IN ('', 'nan') THEN t END FOR t IN texts[4]],
    duration: texts[5][1],
    undeclared: coalesce(texts[5][2], '') = '',
    declared: list_sort(list_distinct([floor(n)::INT FOR n IN list_filter(numbers[3], lambda n: n >= 1 AND n < 18)])),
    amount: CASE WHEN isfinite(usd_disbursements_defl) THEN usd_disbursements_defl END
} AS parsed
FROM typed
