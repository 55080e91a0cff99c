-- Each transaction that broke a rule at its own time, under its first rule.
-- uses: judged_transactions, rule_labels
SELECT trans_id, trans_date AS event_dt, card_num, passport_num AS passport, fio, phone,
    rule_no, event_type
FROM judged_transactions JOIN rule_labels USING (rule_no)
