-- Uses of a card or terminal that has a history, but had no version at the time.
-- uses: card_versions, terminal_versions
WITH versions AS (
    SELECT 'cards' AS entity, id, effective_from, held_until, deleted_flg FROM card_versions
    UNION ALL
    SELECT 'terminals', id, effective_from, held_until, deleted_flg FROM terminal_versions
),
beginnings AS (SELECT entity, id, min(effective_from) AS known_since FROM versions GROUP BY ALL),
uses AS (
    SELECT *, unnest(['cards', 'terminals']) AS entity, unnest([card_num, terminal]) AS id
    FROM (SELECT DISTINCT * FROM fct_transactions)
)
SELECT entity, id AS entity_key,
    CASE WHEN trans_date < known_since THEN 'not_yet_known' ELSE 'deleted' END AS finding,
    count(*) AS transactions, min(trans_date) AS first_dt, max(trans_date) AS last_dt,
    coalesce(sum(amt) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(28, 2) AS success_amt
FROM uses JOIN beginnings USING (entity, id)
WHERE NOT EXISTS (
    FROM versions AS v
    WHERE v.entity = uses.entity AND v.id = uses.id AND deleted_flg = 0
        AND effective_from <= trans_date AND trans_date < held_until
)
GROUP BY ALL
