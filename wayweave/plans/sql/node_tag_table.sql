SELECT
    id AS osm_id,
    'N' AS osm_type,
    tags['junction'] AS junction,
    cardinality(tags)::INT AS n_tags,
    array_to_string([tag.key || '=' || tag.value FOR tag IN list_sort(map_entries(tags))], '|') AS tags
FROM distinct_nodes
WHERE cardinality(distinct_nodes.tags) > 0
