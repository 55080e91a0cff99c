-- Each distinct transaction with the rules that it met at its own time.
-- uses: linked_then
SELECT *, rules_met[1] AS rule_no
FROM (
    SELECT *,
        CASE WHEN card_num IS NOT NULL AND city <> lead(city) OVER card
            THEN lead(trans_date) OVER card - trans_date END AS travel_time,
        CASE WHEN card_num IS NOT NULL AND oper_result = 'SUCCESS'
            AND lag(oper_result) OVER card = 'REJECT' AND lag(oper_result, 2) OVER card = 'REJECT'
            AND amt < lag(amt) OVER card AND lag(amt) OVER card < lag(amt, 2) OVER card
            THEN trans_date - lag(trans_date, 2) OVER card END AS guessing_time,
        list_sort(list_distinct([
            CASE WHEN blacklisted OR passport_valid_to < trans_date THEN 1 END,
            CASE WHEN valid_to < trans_date THEN 2 END,
            CASE WHEN travel_time < INTERVAL 1 HOUR THEN 3 END,
            CASE WHEN guessing_time < INTERVAL 20 MINUTE THEN 4 END
        ])) AS rules_met
    FROM (SELECT DISTINCT * FROM linked_then)
    WINDOW card AS (
        PARTITION BY card_num
        ORDER BY trans_date, trans_id, oper_type, amt, oper_result, terminal
    )
)
