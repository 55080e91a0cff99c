-- Each distinct transaction with its card's activity in the hour and the day up to it.
SELECT trans_id, trans_date, card_num,
    count(*) OVER last_hour AS count_1h,
    count(*) OVER last_day AS count_24h,
    count(*) FILTER (oper_result = 'REJECT') OVER last_day AS rejects_24h,
    coalesce(sum(amt) OVER last_day, 0)::DECIMAL(28, 2) AS amt_24h,
    count(DISTINCT terminal) OVER last_day AS terminals_24h
FROM (SELECT DISTINCT * FROM fct_transactions WHERE card_num IS NOT NULL)
WINDOW
    last_hour AS (
        PARTITION BY card_num ORDER BY trans_date RANGE INTERVAL '00:59:59.999999' PRECEDING
    ),
    last_day AS (
        PARTITION BY card_num ORDER BY trans_date RANGE INTERVAL '23:59:59.999999' PRECEDING
    )
