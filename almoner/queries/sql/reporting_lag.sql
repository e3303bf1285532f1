-- uses: cleaned_grants
WITH dated AS (
    SELECT year_clean, money,
        datediff('month', DATE '2000-01-01', reported_at) + 12 * (2000 - year_clean::BIGINT) AS months_in,
        datediff('month', DATE '2000-01-01', max(reported_at) OVER ()) + 12 * (2000 - year_clean::BIGINT) AS age,
        cume_dist() OVER (PARTITION BY year_clean ORDER BY months_in) AS seen,
        count(*) OVER (PARTITION BY year_clean) AS so_far
    FROM cleaned_grants WHERE year_clean IS NOT NULL AND reported_at IS NOT NULL
), months AS (
    SELECT year_clean, months_in, age, seen, so_far, coalesce(sum(money), 0)::DOUBLE AS funding, count(*) AS grant_count
    FROM dated GROUP BY ALL
), compared AS (
    SELECT own.*, weighted_avg((mature.months_in <= own.months_in)::INT, mature.grant_count) AS usual_share,
        weighted_avg((mature.months_in <= own.age)::INT, mature.grant_count) AS usual_by_now
    FROM months AS own LEFT JOIN months AS mature ON mature.age >= 48 GROUP BY ALL
)
SELECT year_clean, months_in, funding, grant_count, usual_share,
    if(age >= 48, 1, nullif(usual_by_now, 0)) AS completeness, so_far / completeness - so_far AS missing_grants,
    completeness * seen AS share_known
FROM compared
