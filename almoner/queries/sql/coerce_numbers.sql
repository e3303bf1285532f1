-- uses: scored_grants
SELECT row_id, usd_disbursements_defl, usd_commitment_defl,
    gender_marker, climate_change_mitigation, climate_change_adaptation,
    environment, biodiversity, desertification, nutrition
FROM scored_grants
