-- The shortest walk to each client from a listed one; none need be longer than its cluster.
-- uses: client_links, client_identity_clusters
WITH RECURSIVE walks AS (
    SELECT client_id, 0 AS hops, client_id AS nearest_listed
    FROM dim_clients_hist SEMI JOIN fct_blacklist USING (passport_num)
    UNION
    SELECT linked_id, hops + 1, nearest_listed
    FROM walks JOIN client_links USING (client_id) JOIN client_identity_clusters USING (client_id)
    WHERE hops < cluster_size
)
SELECT DISTINCT ON (client_id) * FROM walks ORDER BY client_id, hops, nearest_listed
