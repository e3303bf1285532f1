-- uses: cleaned_grants
SELECT
    * REPLACE (
        parsed.markers[1] AS gender_marker,
        parsed.markers[2] AS climate_change_mitigation,
        parsed.markers[3] AS climate_change_adaptation,
        parsed.markers[4] AS environment,
        parsed.markers[5] AS biodiversity,
        parsed.markers[6] AS desertification,
        parsed.markers[7] AS nutrition
    ),
    round_even(list_sum(parsed.markers) / (2 * list_count(parsed.markers)) * 1e4, 0) / 1e4 AS thematic_score,
    usd_commitment_defl - usd_disbursements_defl AS commitment_gap
FROM cleaned_grants
