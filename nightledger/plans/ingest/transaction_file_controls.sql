-- Control totals per transaction file.
-- uses: well_formed_lines
SELECT file_name, count(*) FILTER (line_no > 1) AS data_lines, count(trans_id) AS good_lines,
    data_lines - good_lines AS bad_lines, count(DISTINCT trans_id) AS distinct_ids,
    coalesce(sum(amt), 0)::DECIMAL(28, 2) AS total_amt,
    min(trans_date) AS first_dt, max(trans_date) AS last_dt,
    count(*) FILTER (trans_date::DATE < file_date) AS late_lines,
    count(*) FILTER (trans_date::DATE > file_date) AS early_lines
FROM transaction_lines LEFT JOIN well_formed_lines USING (file_date, file_name, line_no)
GROUP BY file_name
