-- The client history after a load: stored rows, new versions and tombstones.
WITH changed AS (
    SELECT *, coalesce(update_dt, create_dt) AS change_ts
    FROM src_clients WHERE change_ts > $watermark
),
gone AS (
    SELECT * FROM dim_clients_hist
    WHERE effective_to = $open_end AND deleted_flg = 0
        AND client_id NOT IN (SELECT client_id FROM src_clients)
)
SELECT * REPLACE (strftime(effective_to, '%Y-%m-%d %H:%M:%S') AS effective_to)
FROM (
    SELECT h.* REPLACE (
        CASE
            WHEN h.client_id IN (SELECT client_id FROM gone) THEN $run_time - INTERVAL 1 DAY
            WHEN effective_to = $open_end AND effective_from < change_ts
                THEN change_ts - INTERVAL 1 DAY
            ELSE effective_to
        END AS effective_to
    )
    FROM dim_clients_hist AS h LEFT JOIN changed ON changed.client_id = h.client_id
    UNION ALL
    SELECT * EXCLUDE (create_dt, update_dt, change_ts), change_ts, $open_end, 0 FROM changed
    UNION ALL
    SELECT * EXCLUDE (effective_from, effective_to, deleted_flg), $run_time,
        $run_time - INTERVAL 1 DAY, 1
    FROM gone
)
