-- What each table holds after the first load.
-- uses: source_stamps, well_formed_lines
WITH first_day AS (SELECT min(file_date) AS file_date FROM transaction_lines),
loaded AS (
    SELECT 'dim_' || entity || '_hist' AS table_name, entity_key AS row_key, change_ts AS row_time
    FROM source_stamps
    WHERE change_ts > '1900-01-01'
    UNION ALL
    SELECT 'dim_terminals_hist', terminal_id, file_date + INTERVAL 1 DAY
    FROM terminal_sheets JOIN first_day USING (file_date)
    WHERE terminal_id IS NOT NULL
    UNION ALL
    SELECT 'fct_transactions', trans_id, trans_date
    FROM well_formed_lines JOIN first_day USING (file_date)
    UNION ALL
    SELECT 'fct_blacklist', passport_num, entry_dt
    FROM blacklist_sheets JOIN first_day USING (file_date)
    WHERE entry_dt > '1900-01-01'
)
SELECT table_name, count(row_time) AS row_count, count(DISTINCT row_key) AS key_count,
    min(row_time) AS min_time, max(row_time) AS max_time,
    CASE WHEN table_name <> 'dim_terminals_hist'
        THEN coalesce(max_time, '1900-01-01') END AS watermark
FROM (
    SELECT unnest([
        'dim_cards_hist', 'dim_accounts_hist', 'dim_clients_hist', 'dim_terminals_hist',
        'fct_transactions', 'fct_blacklist'
    ]) AS table_name
)
LEFT JOIN loaded USING (table_name)
GROUP BY table_name
