-- One row per id: its last line, or else its last stored row.
-- uses: well_formed_lines
WITH last_stored AS (
    SELECT * FROM fct_transactions AS t
    QUALIFY lead(trans_id) OVER (PARTITION BY trans_id ORDER BY t) IS NULL
),
last_sent AS (
    SELECT * EXCLUDE (file_date, file_name, line_no) FROM well_formed_lines
    QUALIFY lead(trans_id)
        OVER (PARTITION BY trans_id ORDER BY file_date, file_name, line_no) IS NULL
)
SELECT sent.*,
    CASE
        WHEN kept.trans_id IS NULL THEN 'inserted'
        WHEN sent IS DISTINCT FROM kept THEN 'updated'
        ELSE 'kept'
    END AS outcome
FROM last_sent AS sent LEFT JOIN last_stored AS kept ON kept.trans_id = sent.trans_id
UNION ALL
SELECT *, 'kept' FROM last_stored ANTI JOIN last_sent USING (trans_id)
