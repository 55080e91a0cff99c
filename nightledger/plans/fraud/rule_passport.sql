-- Transactions of holders whose passport is blacklisted or expired at run time.
-- uses: holders_now, rule_labels
SELECT trans_id, trans_date AS event_dt, client_id, passport_num AS passport, blacklisted,
    coalesce(passport_valid_to < $run_time, false) AS expired,
    (SELECT event_type FROM rule_labels WHERE rule_no = 1) AS event_type
FROM fct_transactions JOIN holders_now USING (card_num)
WHERE blacklisted OR passport_valid_to < $run_time
