WITH winners AS (
    SELECT DISTINCT ON (row_id) * FROM grant_revisions
    WHERE row_id IS NOT NULL AND change_type IN ('upsert', 'delete')
    ORDER BY revised_at DESC, revision_id DESC
)
SELECT * FROM grants_raw ANTI JOIN winners USING (row_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_type, revised_at) FROM winners WHERE change_type = 'upsert'
