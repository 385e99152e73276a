WITH RECURSIVE
rivers AS MATERIALIZED (SELECT * FROM network_edges WHERE network = 'waterway'),
upstream(root, target) AS (
    SELECT root, root FROM search_roots WHERE kind = 'outlet'
    UNION
    SELECT root, source FROM upstream JOIN rivers USING (target)
)
SELECT root, osm_id, piece, source AS source_node_id, target AS target_node_id, length
FROM upstream JOIN rivers USING (target)
