-- uses: build_adequacy_index
WITH low AS (
    SELECT * FROM build_adequacy_index WHERE fai_score <= 0.5
), starts AS (
    SELECT country, sector_description, year_clean AS first_year FROM low
    EXCEPT SELECT country, sector_description, year_clean::BIGINT + 1 FROM low
), spells AS (
    SELECT low.country, low.sector_description, first_year::INT AS first_year, max(year_clean) AS last_year,
        count(*)::INT AS year_count, min(fai_score) AS lowest_fai
    FROM low ASOF JOIN starts
        ON low.country = starts.country AND low.sector_description = starts.sector_description
        AND year_clean >= first_year
    GROUP BY ALL
)
SELECT spells.*, later.fai_score AS next_fai
FROM spells LEFT JOIN build_adequacy_index later
    ON later.country = spells.country AND later.sector_description = spells.sector_description
    AND later.year_clean = last_year::BIGINT + 1
