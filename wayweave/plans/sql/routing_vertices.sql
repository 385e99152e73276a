SELECT
    id,
    id AS osm_id,
    any_value(lon) / 1e7 AS lon,
    any_value(lat) / 1e7 AS lat,
    NULL::VARCHAR AS eout,
    NULL::VARCHAR AS cnt,
    NULL::VARCHAR AS chk,
    NULL::VARCHAR AS ein
FROM roads JOIN listings USING (osm_id)
WHERE listings.lon IS NOT NULL
GROUP BY id
HAVING bool_or(is_end) OR count(*) > 1
