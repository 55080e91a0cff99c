-- The client versions that held for some time and changed something, each ending at the next.
-- uses: client_versions
WITH changes AS (
    SELECT *,
        (last_name, first_name, patronymic, date_of_birth, passport_num, passport_valid_to, phone,
            deleted_flg) AS state
    FROM client_versions
    WHERE effective_from < held_until
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY effective_from)
)
SELECT client_id,
    last_name, first_name, patronymic, date_of_birth, passport_num, passport_valid_to, phone,
    effective_from,
    strftime(coalesce(lead(effective_from) OVER client, $open_end), '%Y-%m-%d %H:%M:%S')
        AS effective_to,
    deleted_flg
FROM changes
WINDOW client AS (PARTITION BY id ORDER BY effective_from)
