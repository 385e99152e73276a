WITH
wanted_nodes AS (SELECT root AS wanted_id FROM search_roots UNION SELECT id FROM node_changes),
related AS (
    SELECT network_edges.*, nodes, unnest(list_distinct(nodes || [source, target])) AS wanted_id
    FROM network_edges JOIN network_ways USING (network, osm_id)
)
SELECT related.network, 'node' AS element, wanted_id, osm_id, piece, source, target, length,
    list_contains(nodes, wanted_id) AS listed, lon::INT AS lon, lat::INT AS lat
FROM related
JOIN wanted_nodes USING (wanted_id)
LEFT JOIN network_nodes ON network_nodes.network = related.network AND id = wanted_id
UNION ALL
SELECT network, 'way', osm_id, osm_id, piece, source, target, length, NULL, NULL, NULL
FROM network_edges
WHERE osm_id IN (SELECT id FROM way_changes)
