-- Each stored transaction with the city of its terminal's current version.
-- uses: terminal_versions
SELECT t.*, v.terminal_city AS city
FROM fct_transactions AS t
LEFT JOIN terminal_versions AS v ON v.id = t.terminal AND v.is_current
