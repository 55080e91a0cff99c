-- Each card's transactions, split where twenty minutes or more pass between two.
WITH paused AS (
    SELECT *, trans_date - lag(trans_date) OVER (PARTITION BY card_num ORDER BY trans_date) AS pause
    FROM (SELECT DISTINCT * FROM fct_transactions WHERE card_num IS NOT NULL)
),
numbered AS (
    SELECT *,
        count(*) FILTER (pause >= INTERVAL 20 MINUTE)
            OVER (PARTITION BY card_num ORDER BY trans_date) AS session_no
    FROM paused
)
SELECT card_num, min(trans_date) AS first_dt, max(trans_date) AS last_dt, count(*) AS transactions,
    count(*) FILTER (oper_result = 'REJECT') AS rejects,
    coalesce(sum(amt) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(28, 2) AS success_amt
FROM numbered
GROUP BY card_num, session_no
