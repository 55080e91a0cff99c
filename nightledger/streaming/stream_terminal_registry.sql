-- Each terminal's latest listing, with the span of its listings and its changes of city.
-- uses: terminal_listings
SELECT terminal_id, terminal_type, terminal_city, terminal_address,
    min(file_date) OVER terminal AS first_listed, file_date AS last_listed,
    count(*) FILTER (moved) OVER terminal AS moves,
    (file_date < (SELECT max(file_date) FROM terminal_sheets))::INT AS deleted_flg
FROM (
    SELECT *,
        lag(file_date) OVER by_day IS NOT NULL
            AND terminal_city IS DISTINCT FROM lag(terminal_city) OVER by_day AS moved
    FROM terminal_listings
    WINDOW by_day AS (PARTITION BY terminal_id ORDER BY file_date)
)
WINDOW terminal AS (PARTITION BY terminal_id)
QUALIFY file_date = max(file_date) OVER terminal
