-- The waiting days with their files and run times.
-- uses: well_formed_lines
WITH files AS (
    SELECT file_date, file_name, 'transactions' AS kind FROM transaction_lines
    UNION SELECT file_date, file_name, 'terminals' FROM terminal_sheets
    UNION SELECT file_date, file_name, 'blacklist' FROM blacklist_sheets
),
first_lines AS (
    SELECT DISTINCT ON (file_date) file_date, trans_date AS run_ts
    FROM well_formed_lines
    ORDER BY file_date, file_name, line_no
),
waiting AS (
    SELECT file_date,
        count(*) FILTER (kind = 'transactions') AS transaction_files,
        count(*) FILTER (kind = 'terminals') AS terminal_files,
        count(*) FILTER (kind = 'blacklist') AS blacklist_files,
        run_ts, run_ts - INTERVAL 1 DAY AS prev_ts,
        count(DISTINCT kind) = 3 AND run_ts IS NOT NULL AS is_complete
    FROM files LEFT JOIN first_lines USING (file_date)
    GROUP BY file_date, run_ts
)
SELECT *,
    CASE WHEN is_complete
        THEN count(*) FILTER (is_complete) OVER (ORDER BY file_date) END::INT AS run_no
FROM waiting
