-- uses: cleaned_grants
WITH landed AS (SELECT count(DISTINCT COLUMNS('_name$|country$|^region|sector_description$')) FROM grants_raw),
tidied AS (SELECT count(DISTINCT COLUMNS('_name$|country$|^region|sector_description$')) FROM cleaned_grants)
SELECT *
FROM (UNPIVOT landed ON COLUMNS(*) INTO NAME column_name VALUE distinct_before)
JOIN (UNPIVOT tidied ON COLUMNS(*) INTO NAME column_name VALUE distinct_after) USING (column_name)
