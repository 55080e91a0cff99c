-- From each success, walk back through rejections for as long as the amounts rise.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER card AS place
    FROM (SELECT DISTINCT * FROM fct_transactions WHERE card_num IS NOT NULL)
    WINDOW card AS (
        PARTITION BY card_num
        ORDER BY trans_date, trans_id, oper_type, amt, oper_result, terminal
    )
),
walked AS (
    SELECT trans_id, trans_date AS event_dt, card_num, amt, place, 0::BIGINT AS rejects,
        trans_date AS first_dt, amt AS first_amt, [terminal] AS seen
    FROM numbered
    WHERE oper_result = 'SUCCESS'
    UNION ALL
    SELECT run.trans_id, run.event_dt, run.card_num, run.amt, run.place, run.rejects + 1,
        t.trans_date, t.amt, list_append(run.seen, t.terminal)
    FROM walked AS run
    JOIN numbered AS t ON t.card_num = run.card_num AND t.place = run.place - run.rejects - 1
    WHERE t.oper_result = 'REJECT' AND t.amt > run.first_amt
        AND run.event_dt < t.trans_date + INTERVAL 20 MINUTE
)
SELECT trans_id, event_dt, card_num, amt, rejects, first_dt, first_amt,
    len(list_distinct(seen)) AS terminals
FROM walked
WHERE rejects >= 2
QUALIFY rejects = max(rejects) OVER (PARTITION BY card_num, place)
