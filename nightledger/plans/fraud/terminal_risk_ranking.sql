-- The ten terminals of each city with the highest share of alerts.
-- uses: judged_transactions, terminal_versions
SELECT terminal_city AS city,
    row_number() OVER (
        PARTITION BY terminal_city ORDER BY alerts / transactions DESC, alerts DESC, terminal_id
    )::INT AS rank_no,
    terminal_id, transactions, alerts, alerts / transactions AS alert_rate
FROM (
    SELECT terminal, count(*) AS transactions, count(rule_no) AS alerts
    FROM judged_transactions
    GROUP BY terminal
)
JOIN terminal_versions ON id = terminal AND is_current
WHERE transactions >= 20 AND alerts > 0 AND terminal_city IS NOT NULL
QUALIFY rank_no <= 10
