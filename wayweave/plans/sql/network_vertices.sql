SELECT
    profile,
    id,
    lon / 1e7 AS lon,
    lat / 1e7 AS lat,
    n_way_ends,
    coalesce(array_to_string([tag.key || '=' || tag.value FOR tag IN list_sort(map_entries(tags))], '|'), '') AS tags
FROM (
    SELECT profile, id, count(*)::INT AS n_way_ends
    FROM profile_ways JOIN listings USING (osm_id)
    WHERE is_end
    GROUP BY profile, id
)
JOIN distinct_nodes USING (id)
