SELECT profile, osm_id, nodes[1] AS original_source_node_id, nodes[-1] AS original_target_node_id, n_points, length
FROM profile_ways
