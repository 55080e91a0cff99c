-- Every transaction with every version of what it links to.
SELECT t.trans_id, t.trans_date, t.card_num, t.amt, t.oper_result, card.account_num,
    account.valid_to, client.client_id, client.passport_num, client.passport_valid_to,
    entry.entry_dt, place.terminal_city
FROM fct_transactions AS t
LEFT JOIN dim_terminals_hist AS place ON place.terminal_id = t.terminal
LEFT JOIN dim_cards_hist AS card ON rtrim(card.card_num, ' ') = t.card_num
LEFT JOIN dim_accounts_hist AS account ON account.account_num = card.account_num
LEFT JOIN dim_clients_hist AS client ON client.client_id = account.client
LEFT JOIN fct_blacklist AS entry ON entry.passport_num = client.passport_num
