-- Blacklisted clients with their live cards and what those moved since the listing.
-- uses: client_versions, holders_now
WITH listings AS (
    SELECT passport_num, min(entry_dt) AS listed_since
    FROM (FROM fct_blacklist UNION ALL SELECT passport_num, entry_dt FROM blacklist_sheets)
    WHERE entry_dt IS NOT NULL
    GROUP BY passport_num
)
SELECT client.client_id, client.passport_num, listed_since,
    count(DISTINCT holder.card_num) AS cards,
    count(trans_id) AS transactions, coalesce(sum(amt), 0)::DECIMAL(28, 2) AS total_amt,
    max(trans_date) AS last_dt
FROM client_versions AS client
JOIN listings USING (passport_num)
LEFT JOIN holders_now AS holder ON holder.client_id = client.client_id
LEFT JOIN (SELECT DISTINCT * FROM fct_transactions WHERE oper_result = 'SUCCESS') AS t
    ON t.card_num = holder.card_num AND trans_date >= listed_since
WHERE client.is_current
GROUP BY client.client_id, client.passport_num, listed_since
