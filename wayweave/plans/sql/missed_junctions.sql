SELECT profile, id, count(DISTINCT osm_id)::INT AS n_ways, array_to_string(list_sort(list(DISTINCT osm_id)), ',') AS way_ids
FROM profile_ways JOIN listings USING (osm_id)
WHERE lon IS NOT NULL
GROUP BY profile, id
HAVING count(DISTINCT osm_id) > 1 AND NOT bool_or(is_end)
