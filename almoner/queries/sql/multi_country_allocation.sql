-- uses: cleaned_grants
WITH lists AS (
    SELECT usd_disbursements_defl AS amount, list_distinct([
        nullif(regexp_replace(piece, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'), '')
        FOR piece IN string_split(country, ';')
    ]) AS listed
    FROM cleaned_grants WHERE money IS NOT NULL
), shares AS (
    SELECT amount, greatest(len(listed), 1) AS sharers, unnest(if(len(listed) > 0, listed, [NULL])) AS country
    FROM lists
)
SELECT country_iso3, coalesce(fsum(amount) FILTER (sharers = 1), 0) AS direct_funding,
    coalesce(fsum(amount / sharers) FILTER (sharers > 1), 0) AS shared_funding,
    count(*) FILTER (sharers > 1) AS shared_count
FROM shares LEFT JOIN (SELECT DISTINCT * FROM country_codes) USING (country) GROUP BY ALL
