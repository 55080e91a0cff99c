-- A placeholder for each card that has transactions but no history.
-- uses: well_formed_lines
WITH used AS (
    SELECT rtrim(card_num, ' ') AS card, min(trans_date) AS effective_from
    FROM (
        SELECT card_num, trans_date FROM fct_transactions
        UNION ALL SELECT card_num, trans_date FROM well_formed_lines
    )
    GROUP BY card
)
SELECT coalesce(s.card_num, card || repeat(' ', 20 - length(card))) AS card_num,
    account AS account_num, effective_from, $open_end::VARCHAR AS effective_to, 0 AS deleted_flg,
    s.card_num IS NOT NULL AS in_source
FROM used LEFT JOIN src_cards AS s ON rtrim(s.card_num, ' ') = card
WHERE card <> '' AND card NOT IN (SELECT rtrim(card_num, ' ') FROM dim_cards_hist)
QUALIFY row_number() OVER (PARTITION BY card ORDER BY account NULLS LAST, s.card_num) = 1
