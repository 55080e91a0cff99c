-- What stays hot and what goes cold at the cutoff.
WITH versions(table_name, row_key, row_time, effective_to) AS (
    SELECT 'dim_cards_hist', card_num, effective_from, effective_to FROM dim_cards_hist
    UNION ALL
    SELECT 'dim_accounts_hist', account_num, effective_from, effective_to FROM dim_accounts_hist
    UNION ALL
    SELECT 'dim_clients_hist', client_id, effective_from, effective_to FROM dim_clients_hist
    UNION ALL
    SELECT 'dim_terminals_hist', terminal_id, effective_from, effective_to FROM dim_terminals_hist
),
placed AS (
    SELECT table_name, row_key, row_time, effective_to <> $open_end AND EXISTS (
        FROM versions AS later
        WHERE later.table_name = own.table_name AND later.row_key = own.row_key
            AND later.row_time > own.row_time AND later.row_time <= $cutoff
    ) AS moves
    FROM versions AS own
    UNION ALL
    SELECT 'fct_transactions', trans_id, trans_date, trans_date < $cutoff FROM fct_transactions
)
SELECT table_name, if(moves, 'cold', 'hot') AS store_name, count(row_time) AS row_count,
    count(DISTINCT row_key) AS key_count, min(row_time) AS min_time, max(row_time) AS max_time
FROM unnest([
    'dim_cards_hist', 'dim_accounts_hist', 'dim_clients_hist', 'dim_terminals_hist',
    'fct_transactions'
]) AS names(table_name)
CROSS JOIN unnest([false, true]) AS stores(moves)
LEFT JOIN placed USING (table_name, moves)
GROUP BY table_name, moves
