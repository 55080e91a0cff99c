-- Spending in the 72 hours after a client's phone or passport changed.
-- uses: client_revisions, linked_then
SELECT client_id, changed_at,
    now.phone IS DISTINCT FROM was.phone AS phone_changed,
    now.passport_num IS DISTINCT FROM was.passport_num AS passport_changed,
    count(*) AS transactions, min(trans_date) AS first_dt,
    coalesce(sum(amt), 0)::DECIMAL(28, 2) AS total_amt
FROM client_revisions JOIN (SELECT DISTINCT * FROM linked_then) USING (client_id)
WHERE (phone_changed OR passport_changed)
    AND oper_result = 'SUCCESS' AND oper_type IN ('PAYMENT', 'WITHDRAW')
    AND trans_date >= changed_at AND trans_date < changed_at + INTERVAL 72 HOUR
GROUP BY ALL
