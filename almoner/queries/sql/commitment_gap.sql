-- uses: scored_grants
SELECT row_id, usd_commitment_defl, usd_disbursements_defl, commitment_gap FROM scored_grants
