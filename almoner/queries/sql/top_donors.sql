-- uses: donor_totals
SELECT (row_number() OVER (ORDER BY funding DESC, organization_name))::INT AS position, *,
    funding / (SELECT nullif(sum(money), 0)::DOUBLE FROM cleaned_grants) AS funding_share
FROM donor_totals QUALIFY position <= 10
