-- Each client's alerts, split where more than a day passes between two.
-- uses: judged_transactions
WITH alerts AS (
    SELECT *,
        trans_date - lag(trans_date) OVER (PARTITION BY client_id ORDER BY trans_date) AS pause
    FROM judged_transactions
    WHERE rule_no IS NOT NULL AND client_id IS NOT NULL
),
numbered AS (
    SELECT *,
        count(*) FILTER (pause > INTERVAL 24 HOUR)
            OVER (PARTITION BY client_id ORDER BY trans_date) AS case_no
    FROM alerts
)
SELECT client_id, min(trans_date) AS opened_dt, max(trans_date) AS closed_dt, count(*) AS alerts,
    count(DISTINCT card_num) AS cards, min(rule_no) AS top_rule,
    coalesce(sum(amt), 0)::DECIMAL(28, 2) AS total_amt
FROM numbered
GROUP BY client_id, case_no
