-- Source rows that changed after the watermark.
-- uses: source_stamps
SELECT entity, entity_key, change_ts,
    CASE WHEN create_dt > $watermark THEN 'created' ELSE 'updated' END AS change_kind
FROM source_stamps
WHERE change_ts > $watermark
