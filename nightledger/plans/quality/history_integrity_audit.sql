-- History keys whose rows do not form one clean chain.
-- uses: history_rows
SELECT entity, entity_key, count(*) AS history_rows,
    count(*) FILTER (effective_to = $open_end) AS open_rows,
    count(*) - count(DISTINCT content) AS repeated_rows,
    count(*) FILTER (deleted_flg = 0 AND effective_to < effective_from) AS inverted_rows,
    count(*) FILTER (effective_to >= next_start) AS overlapping_rows,
    count(*) FILTER (deleted_flg = 0 AND next_start > effective_to + INTERVAL 24 HOUR) AS gap_rows
FROM (
    SELECT *,
        lead(effective_from) OVER (
            PARTITION BY entity, entity_key ORDER BY effective_from, deleted_flg, effective_to
        ) AS next_start
    FROM history_rows AS h
)
GROUP BY entity, entity_key
HAVING open_rows > 1 OR repeated_rows + inverted_rows + overlapping_rows + gap_rows > 0
