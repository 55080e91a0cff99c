-- Daily totals of the stored transactions, and of those with the inbox's new ones.
-- uses: unseen_lines
SELECT trans_date::DATE AS trans_day,
    count(*) FILTER (file_date IS NULL) AS old_rows,
    coalesce(sum(amt) FILTER (file_date IS NULL), 0)::DECIMAL(28, 2) AS old_amt,
    count(*) AS new_rows,
    coalesce(sum(amt), 0)::DECIMAL(28, 2) AS new_amt,
    count(*) FILTER (file_date > trans_date::DATE) AS late_rows,
    greatest(max(file_date - trans_date::DATE), 0)::INT AS max_delay_days
FROM (SELECT DISTINCT * FROM fct_transactions UNION ALL BY NAME SELECT * FROM unseen_lines)
GROUP BY trans_day
