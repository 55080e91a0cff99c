-- A terminal is added on the first day that lists it, and deleted on the next one that doesn't.
WITH listed AS (SELECT * FROM terminal_sheets WHERE terminal_id IS NOT NULL),
known AS (
    SELECT *, DATE '0001-01-01' AS known_since FROM dim_terminals_hist
    UNION ALL
    SELECT terminal_id, terminal_type, terminal_city, terminal_address,
        file_date + INTERVAL 1 DAY, $open_end, 0, file_date
    FROM listed ANTI JOIN dim_terminals_hist USING (terminal_id)
    QUALIFY file_date = min(file_date) OVER (PARTITION BY terminal_id)
),
live AS (SELECT * FROM known WHERE effective_to = $open_end AND deleted_flg = 0),
deleted AS (
    SELECT terminal_id, min(file_date)::TIMESTAMP AS deleted_at
    FROM live
    JOIN (SELECT DISTINCT file_date FROM terminal_sheets) ON file_date > known_since
    ANTI JOIN listed USING (terminal_id, file_date)
    GROUP BY terminal_id
)
SELECT terminal_id, terminal_type, terminal_city, terminal_address,
    CASE WHEN is_copy THEN deleted_at ELSE effective_from END AS effective_from,
    strftime(coalesce(deleted_at - INTERVAL 1 DAY, effective_to), '%Y-%m-%d %H:%M:%S')
        AS effective_to,
    CASE WHEN is_copy THEN 1 ELSE deleted_flg END AS deleted_flg
FROM (SELECT *, false AS is_copy FROM known UNION ALL SELECT *, true FROM live)
LEFT JOIN deleted USING (terminal_id)
WHERE NOT is_copy OR deleted_at IS NOT NULL
