-- Nodes of the name-and-ZIP match graph with their component's least node id and size.
WITH nodes AS (
    SELECT DISTINCT 'business' AS node_type, business_id AS node_id, lower(name) AS k1, postal_code AS k2
    FROM business
    WHERE lower(state) = 'nv' AND name IS NOT NULL AND postal_code IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'permit', permit_number, lower(restaurant_name), zip_code
    FROM inspection
    WHERE ds = (SELECT max(ds) FROM inspection) AND restaurant_name IS NOT NULL AND zip_code IS NOT NULL
),
components AS (
    SELECT k1, k2, min(node_id) AS cluster_id, count(*) AS cluster_size
    FROM nodes
    GROUP BY k1, k2
    HAVING count(*) FILTER (WHERE node_type = 'business') > 0
       AND count(*) FILTER (WHERE node_type = 'permit') > 0
)
SELECT node_type, node_id, cluster_id, cluster_size
FROM nodes JOIN components USING (k1, k2)
