-- Links that no history row answers.
SELECT link_name, missing_key, count(*) AS referring_rows, min(seen) AS first_seen,
    max(seen) AS last_seen
FROM (
    SELECT 'transaction_card' AS link_name, t.card_num AS missing_key, trans_date AS seen
    FROM fct_transactions AS t ANTI JOIN dim_cards_hist AS c ON rtrim(c.card_num, ' ') = t.card_num
    UNION ALL
    SELECT 'transaction_terminal', terminal, trans_date
    FROM fct_transactions ANTI JOIN dim_terminals_hist ON terminal_id = terminal
    UNION ALL
    SELECT 'card_account', account_num, effective_from
    FROM dim_cards_hist ANTI JOIN dim_accounts_hist USING (account_num)
    UNION ALL
    SELECT 'account_client', client, effective_from
    FROM dim_accounts_hist ANTI JOIN dim_clients_hist ON client_id = client
)
WHERE missing_key IS NOT NULL
GROUP BY link_name, missing_key
