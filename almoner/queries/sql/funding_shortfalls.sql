-- uses: expected_cells
SELECT * EXCLUDE (unfunded, g_funding), expected_funding - cs_funding AS shortfall, unfunded
FROM expected_cells WHERE shortfall > 1e-6
