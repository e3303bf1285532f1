-- uses: cleaned_grants
SELECT year_clean, sector_description, coalesce(sum(money), 0)::DOUBLE AS funding, count(*) AS grant_count,
    funding / nullif(sum(coalesce(sum(money), 0)) OVER (PARTITION BY year_clean), 0)::DOUBLE AS year_share
FROM cleaned_grants WHERE year_clean IS NOT NULL GROUP BY year_clean, sector_description
