-- What is staged for each source, and where that moves its watermark.
-- uses: source_stamps, well_formed_lines
SELECT source_name, $watermark AS old_mark, count(stamp) AS staged_rows,
    coalesce(max(stamp), $watermark) AS new_mark
FROM (SELECT unnest(['cards', 'accounts', 'clients', 'blacklist', 'transactions']) AS source_name)
LEFT JOIN (
    SELECT entity AS source_name, change_ts AS stamp FROM source_stamps WHERE change_ts > $watermark
    UNION ALL
    SELECT 'blacklist', entry_dt FROM blacklist_sheets
    WHERE entry_dt > $watermark AND file_date = (SELECT max(file_date) FROM blacklist_sheets)
    UNION ALL
    SELECT 'transactions', trans_date FROM well_formed_lines
) USING (source_name)
GROUP BY source_name
