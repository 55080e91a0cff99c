-- Ids that occur more than once, with the columns in which their rows disagree.
-- uses: well_formed_lines
SELECT trans_id, count(*) FILTER (is_stored) AS stored_rows,
    count(*) FILTER (NOT is_stored) AS inbox_rows,
    count(DISTINCT (trans_date, card_num, oper_type, amt, oper_result, terminal)) AS variants,
    concat_ws(
        ',',
        CASE WHEN count(DISTINCT [trans_date]) > 1 THEN 'trans_date' END,
        CASE WHEN count(DISTINCT [card_num]) > 1 THEN 'card_num' END,
        CASE WHEN count(DISTINCT [oper_type]) > 1 THEN 'oper_type' END,
        CASE WHEN count(DISTINCT [amt]) > 1 THEN 'amt' END,
        CASE WHEN count(DISTINCT [oper_result]) > 1 THEN 'oper_result' END,
        CASE WHEN count(DISTINCT [terminal]) > 1 THEN 'terminal' END
    ) AS differing
FROM (
    SELECT *, true AS is_stored FROM fct_transactions
    UNION ALL
    SELECT * EXCLUDE (file_date, file_name, line_no), false FROM well_formed_lines
)
GROUP BY trans_id
HAVING count(*) > 1
