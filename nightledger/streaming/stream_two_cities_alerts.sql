-- Consecutive uses of a card in two known cities within an hour.
-- uses: located_now
SELECT card_num, trans_id, trans_date AS event_dt, city, lead(trans_id) OVER card AS next_trans_id,
    lead(trans_date) OVER card AS next_dt, lead(city) OVER card AS next_city
FROM (SELECT DISTINCT * FROM located_now WHERE card_num IS NOT NULL AND city IS NOT NULL)
WINDOW card AS (
    PARTITION BY card_num
    ORDER BY trans_date, trans_id, oper_type, amt, oper_result, terminal
)
QUALIFY city <> next_city AND next_dt < trans_date + INTERVAL 1 HOUR
