-- Successes after two rejections with falling amounts, within twenty minutes.
-- uses: rule_labels
SELECT trans_id, trans_date AS event_dt, card_num, amt,
    coalesce(lag(amt) OVER card, 0)::DECIMAL(18, 2) AS prev_amt,
    coalesce(lag(amt, 2) OVER card, 0)::DECIMAL(18, 2) AS first_amt,
    lag(trans_date, 2) OVER card AS first_dt,
    (SELECT event_type FROM rule_labels WHERE rule_no = 4) AS event_type
FROM fct_transactions
WHERE card_num IS NOT NULL
WINDOW card AS (
    PARTITION BY card_num
    ORDER BY trans_date, trans_id, oper_type, amt, oper_result, terminal
)
QUALIFY oper_result = 'SUCCESS'
    AND lag(oper_result) OVER card = 'REJECT' AND lag(oper_result, 2) OVER card = 'REJECT'
    AND first_amt > prev_amt AND prev_amt > amt AND trans_date < first_dt + INTERVAL 20 MINUTE
