-- uses: cleaned_grants
SELECT organization_name, year_clean, count(*) AS grant_count, count(*) FILTER (parsed.declared <> []) AS with_goals,
    count(usd_commitment_defl) AS with_commitment, count(duration_years) AS with_duration,
    count(channel_name) AS with_channel, count(*) FILTER (list_count(parsed.markers) > 0) AS screened,
    max(reported_at) AS last_reported
FROM cleaned_grants WHERE organization_name IS NOT NULL GROUP BY ALL
