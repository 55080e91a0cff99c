-- The account history with the source's changes merged in, none of them twice.
WITH changed AS (
    SELECT *, coalesce(update_dt, create_dt) AS change_ts
    FROM src_accounts WHERE change_ts > $watermark
)
SELECT * REPLACE (strftime(effective_to, '%Y-%m-%d %H:%M:%S') AS effective_to)
FROM (
    SELECT h.* REPLACE (
        CASE WHEN effective_to = $open_end AND effective_from < change_ts
            THEN change_ts - INTERVAL 1 DAY ELSE effective_to END AS effective_to
    )
    FROM dim_accounts_hist AS h LEFT JOIN changed ON account = account_num
    UNION ALL
    (
        SELECT account, valid_to, client, change_ts, $open_end, 0 FROM changed
        EXCEPT
        SELECT * FROM dim_accounts_hist
    )
)
