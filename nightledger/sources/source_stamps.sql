-- The key and the times of every row of the three source tables.
SELECT *, coalesce(update_dt, create_dt) AS change_ts
FROM (
    SELECT 'cards' AS entity, card_num AS entity_key, create_dt, update_dt FROM src_cards
    UNION ALL SELECT 'accounts', account, create_dt, update_dt FROM src_accounts
    UNION ALL SELECT 'clients', client_id, create_dt, update_dt FROM src_clients
)
