-- Hits per day and rule.
-- uses: judged_transactions
SELECT trans_date::DATE AS trans_day, met AS rule_no, count(*) AS hits,
    count(*) FILTER (met = rules_met[1]) AS reported, count(DISTINCT card_num) AS cards,
    coalesce(sum(amt), 0)::DECIMAL(28, 2) AS total_amt
FROM (
    SELECT trans_date, card_num, amt, rules_met, unnest(rules_met) AS met FROM judged_transactions
)
GROUP BY trans_day, met
