SELECT
    osm_id,
    count(id)::INT AS n_refs,
    (count(id) - count(lon))::INT AS n_unknown,
    coalesce(bool_or(is_end AND lon IS NULL), false) AS end_unknown,
    osm_id IN (SELECT osm_id FROM way_lines) AS has_line
FROM distinct_ways LEFT JOIN listings USING (osm_id)
GROUP BY osm_id
HAVING count(id) > count(lon) OR osm_id NOT IN (SELECT osm_id FROM way_lines)
