-- uses: cleaned_grants
WITH yearly AS (
    SELECT organization_name, year_clean, coalesce(sum(money), 0) AS paid, count(*) AS grant_count
    FROM cleaned_grants WHERE organization_name IS NOT NULL AND year_clean IS NOT NULL GROUP BY ALL
)
SELECT organization_name, this.year_clean, this.paid::DOUBLE AS funding, this.grant_count,
    (this.paid - max(other.paid) FILTER (other.year_clean = this.year_clean::BIGINT - 1))::DOUBLE AS funding_change,
    sum(other.paid)::DOUBLE AS cumulative_funding
FROM yearly this JOIN yearly other USING (organization_name)
WHERE other.year_clean <= this.year_clean
GROUP BY organization_name, this.year_clean, this.paid, this.grant_count
