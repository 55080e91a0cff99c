-- Distinct successes that complete an amount-guessing pattern.
SELECT trans_id, trans_date AS event_dt, card_num, amt,
    lag(trans_id, 2) OVER card AS first_trans_id,
    lag(trans_date, 2) OVER card AS first_dt, lag(amt, 2) OVER card AS first_amt
FROM (SELECT DISTINCT * FROM fct_transactions WHERE card_num IS NOT NULL)
WINDOW card AS (
    PARTITION BY card_num
    ORDER BY trans_date, trans_id, oper_type, amt, oper_result, terminal
)
QUALIFY oper_result = 'SUCCESS'
    AND lag(oper_result) OVER card = 'REJECT' AND lag(oper_result, 2) OVER card = 'REJECT'
    AND first_amt > lag(amt) OVER card AND lag(amt) OVER card > amt
    AND trans_date < first_dt + INTERVAL 20 MINUTE
