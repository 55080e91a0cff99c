-- Each day's totals with and without repeated rows.
SELECT trans_date::DATE AS trans_day, count(*) AS rows_before,
    count(*) FILTER (is_first) AS rows_after,
    coalesce(sum(amt), 0)::DECIMAL(28, 2) AS amt_before,
    coalesce(sum(amt) FILTER (is_first), 0)::DECIMAL(28, 2) AS amt_after
FROM (SELECT *, row_number() OVER (PARTITION BY t) = 1 AS is_first FROM fct_transactions AS t)
GROUP BY trans_day
