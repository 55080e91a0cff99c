-- Clients who share a passport or a phone that is no placeholder.
WITH held AS (
    SELECT client_id, 'passport' AS kind, passport_num AS detail FROM dim_clients_hist
    UNION SELECT client_id, 'phone', phone FROM dim_clients_hist
),
telling AS (
    SELECT * FROM held WHERE detail <> '' QUALIFY count(*) OVER (PARTITION BY kind, detail) <= 20
)
SELECT DISTINCT one.client_id, other.client_id AS linked_id
FROM telling AS one JOIN telling AS other USING (kind, detail)
WHERE one.client_id <> other.client_id
