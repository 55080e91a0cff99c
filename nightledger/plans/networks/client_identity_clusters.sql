-- Every client with the least of all the clients that it can reach, and their number.
-- uses: client_links
WITH RECURSIVE reached AS (
    SELECT client_id AS origin, client_id FROM dim_clients_hist
    UNION
    SELECT origin, linked_id FROM reached JOIN client_links USING (client_id)
)
SELECT client_id, min(origin) AS cluster_id, count(DISTINCT origin) AS cluster_size
FROM reached
GROUP BY client_id
