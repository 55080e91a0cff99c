-- Every transaction with its card's next and two previous operations.
-- uses: located_now
SELECT trans_id, trans_date, card_num, amt, oper_result, city AS terminal_city,
    coalesce(later.city, 'нет данных') AS next_terminal_city,
    strftime(coalesce(later.trans_date, '5999-12-31'), '%Y-%m-%d %H:%M:%S') AS next_trans_date,
    coalesce(one_back.trans_date, '1900-01-01') AS prev_trans_date,
    coalesce(one_back.amt, 0)::DECIMAL(18, 2) AS prev_amt,
    coalesce(one_back.oper_result, 'нет данных') AS prev_oper_result,
    coalesce(two_back.trans_date, '1900-01-01') AS pre_existing_trans_date,
    coalesce(two_back.amt, 0)::DECIMAL(18, 2) AS pre_existing_amt,
    coalesce(two_back.oper_result, 'нет данных') AS pre_existing_result
FROM (
    SELECT *, lead(t) OVER card AS later, lag(t) OVER card AS one_back,
        lag(t, 2) OVER card AS two_back
    FROM located_now AS t
    WINDOW card AS (
        PARTITION BY card_num
        ORDER BY trans_date, trans_id, oper_type, amt, oper_result, terminal
    )
)
