-- Transactions whose card is next used elsewhere within an hour.
-- uses: located_now, rule_labels
SELECT trans_id, trans_date AS event_dt, card_num, city,
    lead(trans_id) OVER card AS next_trans_id,
    coalesce(lead(city) OVER card, 'нет данных') AS next_city,
    date_sub('second', trans_date, lead(trans_date) OVER card) AS gap_seconds,
    (SELECT event_type FROM rule_labels WHERE rule_no = 3) AS event_type
FROM located_now
WHERE card_num IS NOT NULL
WINDOW card AS (
    PARTITION BY card_num
    ORDER BY trans_date, trans_id, oper_type, amt, oper_result, terminal
)
QUALIFY city <> next_city AND gap_seconds < 3600
