-- The rows of all four histories in one shape; content stands for the whole row.
SELECT 'cards' AS entity, card_num AS entity_key, effective_from, effective_to, deleted_flg,
    dense_rank() OVER (ORDER BY h) AS content
FROM dim_cards_hist AS h
UNION ALL
SELECT 'accounts' AS entity, account_num AS entity_key, effective_from, effective_to, deleted_flg,
    dense_rank() OVER (ORDER BY h) AS content
FROM dim_accounts_hist AS h
UNION ALL
SELECT 'clients' AS entity, client_id AS entity_key, effective_from, effective_to, deleted_flg,
    dense_rank() OVER (ORDER BY h) AS content
FROM dim_clients_hist AS h
UNION ALL
SELECT 'terminals' AS entity, terminal_id AS entity_key, effective_from, effective_to, deleted_flg,
    dense_rank() OVER (ORDER BY h) AS content
FROM dim_terminals_hist AS h
