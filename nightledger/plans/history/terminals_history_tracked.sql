-- Every terminal's state on every list day from its first, reduced to the days on which it changed.
-- uses: terminal_listings
WITH calendar AS (
    SELECT terminal_id, file_date AS list_day
    FROM (
        SELECT terminal_id, min(file_date) AS first_day FROM terminal_listings GROUP BY terminal_id
    )
    JOIN (SELECT DISTINCT file_date FROM terminal_sheets) ON file_date >= first_day
),
states AS (
    SELECT l.terminal_id, terminal_type, terminal_city, terminal_address,
        list_day::TIMESTAMP AS effective_from, (list_day > file_date)::INT AS deleted_flg,
        (terminal_type, terminal_city, terminal_address, deleted_flg) AS state
    FROM calendar AS c
    ASOF JOIN terminal_listings AS l ON l.terminal_id = c.terminal_id AND list_day >= file_date
),
changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state)
        OVER (PARTITION BY terminal_id ORDER BY effective_from)
)
SELECT terminal_id, terminal_type, terminal_city, terminal_address, effective_from,
    strftime(
        coalesce(lead(effective_from) OVER terminal - INTERVAL 1 DAY, $open_end),
        '%Y-%m-%d %H:%M:%S'
    ) AS effective_to,
    deleted_flg
FROM changes
WINDOW terminal AS (PARTITION BY terminal_id ORDER BY effective_from)
