-- uses: cleaned_grants
SELECT year_clean, funding, grant_count,
    string_agg(event_label, ' | ' ORDER BY event_label, event_category) AS event_labels,
    string_agg(event_category, ' | ' ORDER BY event_label, event_category) AS event_categories
FROM (
    SELECT year_clean, coalesce(sum(money), 0)::DOUBLE AS funding, count(*) AS grant_count
    FROM cleaned_grants GROUP BY ALL
)
LEFT JOIN timeline_events ON year = year_clean
WHERE year_clean IS NOT NULL GROUP BY ALL
