-- Totals per hour of the lines that came in time, and the count of those that did not.
-- uses: well_formed_lines
SELECT date_trunc('hour', trans_date) AS hour_start,
    count(*) FILTER (in_time) AS transactions,
    count(*) FILTER (in_time AND oper_result = 'REJECT') AS rejects,
    coalesce(sum(amt) FILTER (in_time), 0)::DECIMAL(28, 2) AS total_amt,
    count(*) FILTER (NOT in_time) AS too_late
FROM (SELECT *, file_date - trans_date::DATE < 2 AS in_time FROM well_formed_lines)
GROUP BY hour_start
