-- uses: expected_cells
-- The floor is the level of the last cell, worst first, that the budget can lift at all.
WITH levels AS (
    SELECT *, cs_funding / expected_funding AS served, row_number() OVER worst_first AS place,
        (0.1 * g_funding + sum(cs_funding) OVER worst_first) / sum(expected_funding) OVER worst_first AS level
    FROM expected_cells
    WINDOW worst_first AS (PARTITION BY year_clean ORDER BY cs_funding / expected_funding, country, sector_description)
), floors AS (
    SELECT year_clean, arg_max(level, place) AS floor_level FROM levels WHERE level > served GROUP BY ALL
)
SELECT year_clean, country, sector_description, cs_funding, expected_funding, floor_level,
    floor_level * expected_funding - cs_funding AS top_up
FROM expected_cells JOIN floors USING (year_clean) WHERE top_up > 1e-6
