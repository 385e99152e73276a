SELECT
    id,
    version,
    coalesce(array_to_string(nodes, ','), '') AS nodes,
    coalesce(array_to_string([tag.key || '=' || tag.value FOR tag IN list_sort(map_entries(tags))], '|'), '') AS tags,
    change_id IS NOT NULL AS changed
FROM (
    SELECT DISTINCT ON (id) *
    FROM (FROM map_ways UNION ALL BY NAME FROM way_changes)
    ORDER BY id, version DESC, change_id DESC NULLS FIRST
) winners
WHERE op IS DISTINCT FROM 'delete' AND winners.nodes IS NOT NULL
