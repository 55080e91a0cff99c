-- The client history with a new version for each source row that is not a current version.
-- uses: client_versions
WITH changed AS (
    SELECT * EXCLUDE (create_dt, update_dt) FROM src_clients
    EXCEPT
    SELECT client_id,
        last_name, first_name, patronymic, date_of_birth, passport_num, passport_valid_to, phone
    FROM client_versions
    WHERE is_current
)
SELECT * REPLACE (strftime(effective_to, '%Y-%m-%d %H:%M:%S') AS effective_to)
FROM (
    SELECT * REPLACE (
        CASE WHEN effective_to = $open_end AND client_id IN (SELECT client_id FROM changed)
            THEN $comparison_time - INTERVAL 1 DAY ELSE effective_to END AS effective_to
    )
    FROM dim_clients_hist
    UNION ALL
    SELECT *, $comparison_time, $open_end, 0 FROM changed
)
