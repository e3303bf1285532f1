WITH valid AS (
    SELECT DISTINCT ON (revision_id) * FROM grant_revisions
    WHERE row_id IS NOT NULL AND change_type IN ('upsert', 'delete')
), firsts AS (
    SELECT DISTINCT ON (row_id) row_id, revised_at, change_type FROM valid ORDER BY revised_at, revision_id
)
SELECT grants_raw.*, NULL::BIGINT AS revision_id, NULL::TIMESTAMP AS valid_from, revised_at AS valid_to,
    change_type AS ended_by
FROM grants_raw LEFT JOIN firsts USING (row_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_type, revised_at), revised_at AS valid_from, lead(revised_at) OVER in_turn AS valid_to,
    lead(change_type) OVER in_turn AS ended_by
FROM valid
WINDOW in_turn AS (PARTITION BY row_id ORDER BY revised_at, revision_id)
QUALIFY change_type = 'upsert'
