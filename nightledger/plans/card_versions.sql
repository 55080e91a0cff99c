-- The card history in version order: which row is current, and until when each one held.
SELECT *,
    rtrim(card_num, ' ') AS id,
    effective_to = $open_end AND deleted_flg = 0 AS is_live,
    is_live AND NOT coalesce(bool_or(is_live) OVER later_rows, false) AS is_current,
    coalesce(min(effective_from) OVER later_rows, 'infinity') AS held_until
FROM dim_cards_hist
WINDOW later_rows AS (
    PARTITION BY rtrim(card_num, ' ')
    ORDER BY effective_from, deleted_flg, effective_to,
        card_num, account_num
    ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
)
