-- Turnover by city, operation type and day, with subtotals.
-- uses: located_then
SELECT (3 - bit_count(grouping(city, oper_type, trans_day)))::INT AS level_no,
    city, oper_type, trans_day, count(*) AS transactions,
    count(*) FILTER (oper_result = 'REJECT') AS rejects, count(DISTINCT card_num) AS cards,
    coalesce(sum(amt) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(28, 2) AS success_amt
FROM (SELECT DISTINCT *, trans_date::DATE AS trans_day FROM located_then)
GROUP BY ROLLUP (city, oper_type, trans_day)
HAVING count(*) > 0
