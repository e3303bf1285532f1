-- uses: cleaned_grants
WITH labels AS (SELECT COLUMNS('_name$|country$|^region|sector_description$') FROM cleaned_grants)
SELECT column_name, label, first_value(label) OVER most_used_first AS usual_label, count(*) AS grant_count
FROM (UNPIVOT labels ON COLUMNS(*) INTO NAME column_name VALUE label)
GROUP BY column_name, label
WINDOW most_used_first AS (
    PARTITION BY column_name, regexp_replace(lower(label), '[\t-\r\x{85}\p{Z}]+', ' ', 'g')
    ORDER BY count(*) DESC, label
)
QUALIFY label <> usual_label
