-- Transactions with a use of the same card in another city less than an hour away.
-- uses: located_then
WITH known AS (
    SELECT DISTINCT *, date_trunc('hour', trans_date) AS own_hour
    FROM located_then
    WHERE card_num IS NOT NULL AND city IS NOT NULL
),
nearby AS (SELECT *, own_hour + to_hours(unnest([-1, 0, 1])) AS seen_from FROM known)
SELECT t.trans_id, t.trans_date, t.card_num, t.city, count(*) AS conflicts,
    min(abs(date_sub('second', t.trans_date, other.trans_date))) AS nearest_seconds
FROM known AS t
JOIN nearby AS other ON other.card_num = t.card_num AND other.seen_from = t.own_hour
WHERE other.city <> t.city AND abs(date_sub('second', t.trans_date, other.trans_date)) < 3600
GROUP BY t.trans_id, t.trans_date, t.card_num, t.oper_type, t.amt, t.oper_result, t.terminal, t.city
