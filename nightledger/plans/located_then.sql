-- Each stored transaction with the city in which its terminal stood at the time.
-- uses: terminal_versions
SELECT t.*, v.terminal_city AS city
FROM fct_transactions AS t
LEFT JOIN terminal_versions AS v ON v.id = t.terminal AND v.deleted_flg = 0
    AND v.effective_from <= t.trans_date AND t.trans_date < v.held_until
