-- The client history in version order: which row is current, and until when each one held.
SELECT *,
    client_id AS id,
    effective_to = $open_end AND deleted_flg = 0 AS is_live,
    is_live AND NOT coalesce(bool_or(is_live) OVER later_rows, false) AS is_current,
    coalesce(min(effective_from) OVER later_rows, 'infinity') AS held_until
FROM dim_clients_hist
WINDOW later_rows AS (
    PARTITION BY client_id
    ORDER BY effective_from, deleted_flg, effective_to,
        last_name, first_name, patronymic, date_of_birth, passport_num, passport_valid_to, phone
    ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
)
