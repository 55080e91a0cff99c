-- The account history after a load: stored rows, new versions and tombstones.
WITH changed AS (
    SELECT *, coalesce(update_dt, create_dt) AS change_ts
    FROM src_accounts WHERE change_ts > $watermark
),
gone AS (
    SELECT * FROM dim_accounts_hist
    WHERE effective_to = $open_end AND deleted_flg = 0
        AND account_num NOT IN (SELECT account FROM src_accounts)
)
SELECT * REPLACE (strftime(effective_to, '%Y-%m-%d %H:%M:%S') AS effective_to)
FROM (
    SELECT h.* REPLACE (
        CASE
            WHEN h.account_num IN (SELECT account_num FROM gone) THEN $run_time - INTERVAL 1 DAY
            WHEN effective_to = $open_end AND effective_from < change_ts
                THEN change_ts - INTERVAL 1 DAY
            ELSE effective_to
        END AS effective_to
    )
    FROM dim_accounts_hist AS h LEFT JOIN changed ON changed.account = h.account_num
    UNION ALL
    SELECT account, valid_to, client, change_ts, $open_end, 0 FROM changed
    UNION ALL
    SELECT * EXCLUDE (effective_from, effective_to, deleted_flg), $run_time,
        $run_time - INTERVAL 1 DAY, 1
    FROM gone
)
