-- Sliding hours in which a terminal rejected at least three and at least half of its uses.
SELECT terminal, window_start, count(*) AS transactions,
    count(*) FILTER (oper_result = 'REJECT') AS rejects,
    count(DISTINCT card_num) FILTER (oper_result = 'REJECT') AS rejected_cards
FROM (
    SELECT *,
        time_bucket(INTERVAL 15 MINUTE, trans_date) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM (SELECT DISTINCT * FROM fct_transactions WHERE terminal IS NOT NULL)
)
GROUP BY terminal, window_start
HAVING rejects >= 3 AND 2 * rejects >= transactions
