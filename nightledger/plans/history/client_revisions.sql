-- Each client version that is no tombstone, as a whole row, beside the one before it.
WITH versions AS (
    SELECT * FROM dim_clients_hist AS h
    WHERE deleted_flg = 0
    QUALIFY lead(client_id)
        OVER (PARTITION BY client_id, effective_from ORDER BY effective_to, h) IS NULL
)
SELECT client_id, effective_from AS changed_at, v AS now,
    lag(v) OVER (PARTITION BY client_id ORDER BY effective_from) AS was
FROM versions AS v
QUALIFY was IS NOT NULL
