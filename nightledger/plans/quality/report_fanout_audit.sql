-- The wide join, built and counted per transaction and then per card.
SELECT card_num, count(*) AS transactions, sum(copies)::BIGINT AS joined_rows,
    max(copies) AS max_copies
FROM (
    SELECT t.card_num, count(*) AS copies
    FROM (SELECT *, row_number() OVER () AS row_no FROM fct_transactions) AS t
    LEFT JOIN dim_terminals_hist AS place ON place.terminal_id = t.terminal
    LEFT JOIN dim_cards_hist AS card ON rtrim(card.card_num, ' ') = t.card_num
    LEFT JOIN dim_accounts_hist AS account ON account.account_num = card.account_num
    LEFT JOIN dim_clients_hist AS client ON client.client_id = account.client
    LEFT JOIN fct_blacklist AS entry ON entry.passport_num = client.passport_num
    GROUP BY t.card_num, t.row_no
)
WHERE card_num IS NOT NULL
GROUP BY card_num
HAVING max(copies) > 1
