-- Uses of a passport from seven days before a listing until thirty days after it.
-- uses: holders_now
SELECT trans_id, trans_date, card_num, client_id, passport_num, entry_dt,
    trans_date < entry_dt AS before_listing
FROM (SELECT DISTINCT * FROM fct_transactions)
JOIN holders_now USING (card_num)
JOIN (SELECT DISTINCT * FROM fct_blacklist) USING (passport_num)
WHERE trans_date >= entry_dt - INTERVAL 7 DAY AND trans_date < entry_dt + INTERVAL 30 DAY
