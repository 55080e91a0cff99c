-- Alerts of the two sequence rules under six time limits.
-- uses: judged_transactions
WITH settings AS (
    SELECT rule_no, unnest([5, 10, 20, 60, 120, 240]) AS limit_minutes
    FROM (SELECT unnest([3, 4]) AS rule_no)
),
patterns AS (
    SELECT card_num, unnest([3, 4]) AS kind, unnest([travel_time, guessing_time]) AS duration
    FROM judged_transactions
)
SELECT rule_no, limit_minutes, count(card_num) AS alerts, count(DISTINCT card_num) AS cards
FROM settings
LEFT JOIN patterns ON kind = rule_no AND duration < to_minutes(limit_minutes)
GROUP BY rule_no, limit_minutes
