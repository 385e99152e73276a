SELECT table_name, key_value, CASE WHEN key_value IS NULL THEN 'null' ELSE 'repeated' END AS problem, count(*) AS n_rows
FROM (
    SELECT 'map_nodes' AS table_name, id AS key_value FROM map_nodes
    UNION ALL SELECT 'map_ways', id FROM map_ways
    UNION ALL SELECT 'legacy_vertices', id FROM legacy_vertices
    UNION ALL SELECT 'legacy_edges', gid FROM legacy_edges
    UNION ALL SELECT 'route_requests', trial FROM route_requests
    UNION ALL SELECT 'search_roots', root FROM search_roots
)
GROUP BY table_name, key_value
HAVING key_value IS NULL OR count(*) > 1
