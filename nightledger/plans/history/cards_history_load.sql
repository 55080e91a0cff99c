-- The card history after a load: stored rows, new versions and tombstones.
WITH changed AS (
    SELECT *, coalesce(update_dt, create_dt) AS change_ts
    FROM src_cards WHERE change_ts > $watermark
),
gone AS (
    SELECT * FROM dim_cards_hist
    WHERE effective_to = $open_end AND deleted_flg = 0
        AND card_num NOT IN (SELECT card_num FROM src_cards)
)
SELECT * REPLACE (strftime(effective_to, '%Y-%m-%d %H:%M:%S') AS effective_to)
FROM (
    SELECT h.* REPLACE (
        CASE
            WHEN h.card_num IN (SELECT card_num FROM gone) THEN $run_time - INTERVAL 1 DAY
            WHEN effective_to = $open_end AND effective_from < change_ts
                THEN change_ts - INTERVAL 1 DAY
            ELSE effective_to
        END AS effective_to
    )
    FROM dim_cards_hist AS h LEFT JOIN changed ON changed.card_num = h.card_num
    UNION ALL
    SELECT card_num, account, change_ts, $open_end, 0 FROM changed
    UNION ALL
    SELECT * EXCLUDE (effective_from, effective_to, deleted_flg), $run_time,
        $run_time - INTERVAL 1 DAY, 1
    FROM gone
)
