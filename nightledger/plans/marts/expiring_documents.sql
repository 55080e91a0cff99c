-- Contracts and passports of live cards that expire within thirty days.
-- uses: holders_now
SELECT card_num, document, account_num, expires_at,
    count(trans_id) AS transactions, max(trans_date) AS last_used
FROM (
    SELECT card_num, account_num, unnest(['contract', 'passport']) AS document,
        unnest([valid_to, passport_valid_to]) AS expires_at
    FROM holders_now
)
LEFT JOIN (SELECT DISTINCT * FROM fct_transactions) USING (card_num)
WHERE expires_at >= $run_time AND expires_at < $run_time + INTERVAL 30 DAY
GROUP BY card_num, document, account_num, expires_at
