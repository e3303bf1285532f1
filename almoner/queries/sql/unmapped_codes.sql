-- uses: grants_with_goals
SELECT level, code, count(*) AS grant_count, count(*) FILTER (parsed.undeclared) AS undeclared_count,
    count(*) FILTER (parsed.undeclared AND assigned = []) AS goalless_count
FROM (
    SELECT 'subsector' AS level, parsed.subsector AS code, parsed, assigned FROM grants_with_goals
    WHERE parsed.subsector NOT IN (SELECT code FROM subsector_goals)
    UNION ALL
    SELECT 'sector', parsed.sector, parsed, assigned FROM grants_with_goals
    WHERE parsed.sector NOT IN (SELECT code FROM sector_goals)
)
WHERE code IS NOT NULL GROUP BY ALL
