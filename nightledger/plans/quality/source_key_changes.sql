-- Keys that are new, deleted or back again.
-- uses: source_stamps, history_rows
WITH present AS (
    SELECT entity, entity_key, true AS is_present FROM source_stamps
    UNION
    SELECT 'terminals', terminal_id, true FROM terminal_sheets
    WHERE terminal_id IS NOT NULL AND file_date = (SELECT min(file_date) FROM terminal_sheets)
),
recorded AS (
    SELECT entity, entity_key, count(*) AS all_rows,
        count(*) FILTER (effective_to = $open_end AND deleted_flg = 0) AS live
    FROM history_rows
    GROUP BY entity, entity_key
)
SELECT entity, entity_key,
    CASE
        WHEN all_rows IS NULL THEN 'new'
        WHEN is_present IS NULL AND live > 0 THEN 'deleted'
        WHEN is_present AND live = 0 THEN 'returned'
    END AS change_kind,
    coalesce(all_rows, 0) AS history_rows, coalesce(live, 0) AS live_rows
FROM present FULL JOIN recorded USING (entity, entity_key)
WHERE change_kind IS NOT NULL
