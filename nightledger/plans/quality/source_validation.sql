-- One row per source row and problem.
-- uses: source_stamps
SELECT entity, entity_key, 'undated' AS problem FROM source_stamps WHERE change_ts IS NULL
UNION ALL
SELECT entity, entity_key, 'updated_before_created' FROM source_stamps WHERE update_dt < create_dt
UNION ALL
SELECT 'cards', card_num, 'no_owner' FROM src_cards ANTI JOIN src_accounts USING (account)
UNION ALL
SELECT 'accounts', account, 'no_owner' FROM src_accounts ANTI JOIN src_clients ON client = client_id
UNION ALL
SELECT 'clients', client_id, 'bad_passport' FROM src_clients
WHERE regexp_full_match(passport_num, '[0-9]{4} [0-9]{6}') IS NOT TRUE
UNION ALL
SELECT 'clients', client_id, 'shared_passport' FROM src_clients
QUALIFY count(passport_num) OVER (PARTITION BY passport_num) > 1
