-- uses: index_outcomes, build_adequacy_index
WITH largest AS (
    SELECT DISTINCT ON (year_clean, country, sector_description)
        year_clean, country, sector_description, organization_name AS top_donor, sum(money) AS gift
    FROM index_outcomes WHERE eligible AND organization_name IS NOT NULL
    GROUP BY ALL HAVING gift > 0 ORDER BY gift DESC, top_donor
), reduced AS (
    SELECT *, (cs_funding::DECIMAL(36, 10) - gift)::DOUBLE AS cs, (c_funding::DECIMAL(36, 10) - gift)::DOUBLE AS c,
        (s_funding::DECIMAL(36, 10) - gift)::DOUBLE AS s, (g_funding::DECIMAL(36, 10) - gift)::DOUBLE AS g
    FROM build_adequacy_index JOIN largest USING (year_clean, country, sector_description)
    WHERE least(c_funding, s_funding, g_funding) > 0
)
SELECT year_clean, country, country_iso3, sector_description, top_donor, gift::DOUBLE AS donor_funding, cs_funding,
    country_sector_share / country_total_share AS adequacy,
    CASE WHEN least(c, s, g) > 0 THEN (cs / s) / (c / g) END AS adequacy_without,
    adequacy > 0.5 AND coalesce(adequacy_without, 0) <= 0.5 AS at_risk
FROM reduced
