-- One row per attribute that a client version changed.
-- uses: client_revisions
SELECT *
FROM (
    SELECT client_id, changed_at,
        unnest([
            'last_name', 'first_name', 'patronymic', 'date_of_birth',
            'passport_num', 'passport_valid_to', 'phone'
        ]) AS attribute,
        unnest([
            was.last_name, was.first_name, was.patronymic, left(was.date_of_birth::VARCHAR, 19),
            was.passport_num, left(was.passport_valid_to::VARCHAR, 19), was.phone
        ]) AS old_value,
        unnest([
            now.last_name, now.first_name, now.patronymic, left(now.date_of_birth::VARCHAR, 19),
            now.passport_num, left(now.passport_valid_to::VARCHAR, 19), now.phone
        ]) AS new_value
    FROM client_revisions
)
WHERE old_value IS DISTINCT FROM new_value
