-- Each stored transaction with its city, account, client and blacklisting at the time.
-- uses: located_then, card_versions, account_versions, client_versions
SELECT t.*, card.account_num, account.valid_to,
    client.client_id, client.passport_num, client.passport_valid_to, client.phone,
    concat(client.last_name, ' ', client.first_name, ' ', client.patronymic) AS fio,
    EXISTS (
        FROM fct_blacklist AS entry
        WHERE entry.passport_num = client.passport_num AND entry.entry_dt <= t.trans_date
    ) AS blacklisted
FROM located_then AS t
LEFT JOIN card_versions AS card ON card.id = t.card_num AND card.deleted_flg = 0
    AND card.effective_from <= t.trans_date AND t.trans_date < card.held_until
LEFT JOIN account_versions AS account ON account.id = card.account_num AND account.deleted_flg = 0
    AND account.effective_from <= t.trans_date AND t.trans_date < account.held_until
LEFT JOIN client_versions AS client ON client.id = account.client AND client.deleted_flg = 0
    AND client.effective_from <= t.trans_date AND t.trans_date < client.held_until
