-- The terminal history in version order: which row is current, and until when each one held.
SELECT *,
    terminal_id AS id,
    effective_to = $open_end AND deleted_flg = 0 AS is_live,
    is_live AND NOT coalesce(bool_or(is_live) OVER later_rows, false) AS is_current,
    coalesce(min(effective_from) OVER later_rows, 'infinity') AS held_until
FROM dim_terminals_hist
WINDOW later_rows AS (
    PARTITION BY terminal_id
    ORDER BY effective_from, deleted_flg, effective_to,
        terminal_type, terminal_city, terminal_address
    ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
)
