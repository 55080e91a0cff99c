-- Source rows that count as loaded but are not their key's current version.
-- uses: source_stamps, account_versions, client_versions
WITH padded_cards AS (
    SELECT DISTINCT ON (card_num) card_num AS id, account_num
    FROM dim_cards_hist
    WHERE effective_to = $open_end AND deleted_flg = 0
    ORDER BY card_num, effective_from DESC, account_num DESC NULLS FIRST
),
compared AS (
    SELECT 'cards' AS entity, s.card_num AS entity_key, v.id,
        concat_ws(
            ',',
            CASE WHEN s.account IS DISTINCT FROM v.account_num THEN 'account_num' END
        ) AS differences
    FROM src_cards AS s LEFT JOIN padded_cards AS v ON v.id = s.card_num
    UNION ALL
    SELECT 'accounts' AS entity, s.account AS entity_key, v.id,
        concat_ws(
            ',',
            CASE WHEN s.valid_to IS DISTINCT FROM v.valid_to THEN 'valid_to' END,
            CASE WHEN s.client IS DISTINCT FROM v.client THEN 'client' END
        ) AS differences
    FROM src_accounts AS s LEFT JOIN account_versions AS v ON v.id = s.account AND v.is_current
    UNION ALL
    SELECT 'clients' AS entity, s.client_id AS entity_key, v.id,
        concat_ws(
            ',',
            CASE WHEN s.last_name IS DISTINCT FROM v.last_name THEN 'last_name' END,
            CASE WHEN s.first_name IS DISTINCT FROM v.first_name THEN 'first_name' END,
            CASE WHEN s.patronymic IS DISTINCT FROM v.patronymic THEN 'patronymic' END,
            CASE WHEN s.date_of_birth IS DISTINCT FROM v.date_of_birth THEN 'date_of_birth' END,
            CASE WHEN s.passport_num IS DISTINCT FROM v.passport_num THEN 'passport_num' END,
            CASE WHEN s.passport_valid_to IS DISTINCT FROM v.passport_valid_to
                THEN 'passport_valid_to' END,
            CASE WHEN s.phone IS DISTINCT FROM v.phone THEN 'phone' END
        ) AS differences
    FROM src_clients AS s LEFT JOIN client_versions AS v ON v.id = s.client_id AND v.is_current
)
SELECT entity, entity_key, CASE WHEN id IS NULL THEN 'missing' ELSE 'stale' END AS finding,
    change_ts,
    CASE WHEN id IS NOT NULL THEN differences END AS differing
FROM compared JOIN source_stamps USING (entity, entity_key)
WHERE (change_ts IS NULL OR change_ts <= $watermark) AND (id IS NULL OR differences <> '')
