-- uses: scored_grants
SELECT row_id, gender_marker, climate_change_mitigation, climate_change_adaptation,
    environment, biodiversity, desertification, nutrition, thematic_score
FROM scored_grants
