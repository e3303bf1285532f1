-- uses: cleaned_grants
SELECT channel_name, count(*) AS grant_estimate, (sum(count(*)) OVER ())::BIGINT AS total_grants
FROM cleaned_grants WHERE channel_name IS NOT NULL GROUP BY channel_name
QUALIFY grant_estimate * 200 >= total_grants
