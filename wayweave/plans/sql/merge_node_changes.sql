SELECT
    id,
    version,
    lon,
    lat,
    coalesce(array_to_string([tag.key || '=' || tag.value FOR tag IN list_sort(map_entries(tags))], '|'), '') AS tags,
    change_id IS NOT NULL AS changed
FROM (
    SELECT DISTINCT ON (id) *
    FROM (FROM distinct_nodes UNION ALL BY NAME FROM node_changes)
    ORDER BY id, version DESC, change_id DESC NULLS FIRST
)
WHERE op IS DISTINCT FROM 'delete' AND lon IS NOT NULL AND lat IS NOT NULL
