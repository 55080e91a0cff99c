-- Transactions on accounts whose contract has ended at run time.
-- uses: holders_now, rule_labels
SELECT trans_id, trans_date AS event_dt, account_num, valid_to, trans_date > valid_to AS after_end,
    (SELECT event_type FROM rule_labels WHERE rule_no = 2) AS event_type
FROM fct_transactions JOIN holders_now USING (card_num)
WHERE valid_to < $run_time
