SELECT DISTINCT
    trial,
    origin.id AS from_vertex,
    destination.id AS to_vertex,
    CASE
        WHEN from_node IS NULL OR to_node IS NULL THEN 'invalid'
        WHEN origin.id IS NULL OR destination.id IS NULL THEN 'unknown'
        WHEN from_node = to_node THEN 'same'
        ELSE 'ready'
    END AS status
FROM route_requests
LEFT JOIN legacy_vertices origin ON origin.osm_id = from_node
LEFT JOIN legacy_vertices destination ON destination.osm_id = to_node
