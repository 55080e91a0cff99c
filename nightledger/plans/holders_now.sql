-- Each live card with the current versions of its account and client.
-- uses: card_versions, account_versions, client_versions
SELECT card.id AS card_num, card.account_num, account.valid_to,
    client.client_id, client.passport_num, client.passport_valid_to, client.phone,
    concat(client.last_name, ' ', client.first_name, ' ', client.patronymic) AS fio,
    EXISTS (FROM fct_blacklist AS entry WHERE entry.passport_num = client.passport_num)
        AS blacklisted
FROM card_versions AS card
LEFT JOIN account_versions AS account ON account.id = card.account_num AND account.is_current
LEFT JOIN client_versions AS client ON client.id = account.client AND client.is_current
WHERE card.is_current
