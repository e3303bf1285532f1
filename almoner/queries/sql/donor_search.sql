-- uses: donor_totals
SELECT *, rank() OVER (ORDER BY funding DESC) AS overall_rank
FROM donor_totals QUALIFY contains(lower(organization_name), 'fundación')
