-- A card's state at each moment when it or one of its accounts changed, reduced to real changes.
-- uses: card_versions, account_versions
WITH moments AS (
    SELECT id, effective_from AS valid_from FROM card_versions
    UNION
    SELECT card.id, account.effective_from
    FROM card_versions AS card JOIN account_versions AS account USING (account_num)
),
states AS (
    SELECT m.*, card.id IS NOT NULL AS issued, card.account_num, account.client AS client_id
    FROM moments AS m
    LEFT JOIN card_versions AS card ON card.id = m.id AND card.deleted_flg = 0
        AND card.effective_from <= valid_from AND valid_from < card.held_until
    LEFT JOIN account_versions
        AS account ON account.id = card.account_num AND account.deleted_flg = 0
        AND account.effective_from <= valid_from AND valid_from < account.held_until
),
changes AS (
    SELECT * FROM states
    QUALIFY (issued, account_num, client_id)
        IS DISTINCT FROM lag((issued, account_num, client_id))
            OVER (PARTITION BY id ORDER BY valid_from)
)
SELECT id AS card_num, valid_from,
    strftime(coalesce(lead(valid_from) OVER card, $open_end), '%Y-%m-%d %H:%M:%S') AS valid_until,
    account_num, client_id
FROM changes
WINDOW card AS (PARTITION BY id ORDER BY valid_from)
QUALIFY issued
