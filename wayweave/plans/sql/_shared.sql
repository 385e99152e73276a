WITH
distinct_nodes AS (SELECT DISTINCT ON (id) * FROM map_nodes),
distinct_ways AS (SELECT DISTINCT ON (id) id AS osm_id, * EXCLUDE (id) FROM map_ways),
listings AS (
    SELECT w.osm_id, w.pos, w.id, w.pos IN (1, w.n_refs) AS is_end, n.lon::BIGINT AS lon, n.lat::BIGINT AS lat
    FROM (
        SELECT osm_id, len(nodes) AS n_refs, generate_subscripts(nodes, 1) AS pos, unnest(nodes) AS id
        FROM distinct_ways
    ) w
    LEFT JOIN distinct_nodes n USING (id)
),
line_points AS (
    SELECT osm_id, pos, lon, lat, sqrt((lon - lag(lon) OVER way) ** 2 + (lat - lag(lat) OVER way) ** 2) AS step
    FROM listings
    WHERE lon IS NOT NULL
    WINDOW way AS (PARTITION BY osm_id ORDER BY pos)
    QUALIFY step IS DISTINCT FROM 0
),
way_lines AS (
    SELECT *
    FROM distinct_ways
    JOIN (
        SELECT osm_id, count(*)::INT AS n_points, sum(step) / 1e7 AS length
        FROM line_points
        GROUP BY osm_id
        HAVING count(*) > 1
    ) USING (osm_id)
),
profile_ways AS (
    SELECT *
    FROM (
        SELECT 'pedestrian' AS profile, * FROM way_lines
        WHERE tags['highway'] IN (
            'bridleway', 'crossing', 'footway', 'living_street', 'path', 'pedestrian',
            'residential', 'road', 'service', 'sidewalk', 'steps', 'track'
        )
        UNION ALL
        SELECT 'waterway', * FROM way_lines WHERE tags['waterway'] IS NOT NULL
        UNION ALL
        SELECT 'power', * FROM way_lines WHERE tags['power'] IN ('cable', 'line', 'minor_line')
    )
    WHERE tags['area'] IS DISTINCT FROM 'yes'
),
way_classes AS (
    SELECT
        osm_id,
        99 + list_position([
            'road', 'motorway', 'motorway_link', 'motorway_junction', 'trunk', 'trunk_link', 'primary',
            'primary_link', 'secondary', 'tertiary', 'residential', 'living_street', 'service', 'track',
            'pedestrian', 'services', 'bus_guideway', 'path', 'cycleway', 'footway', 'bridleway', 'byway',
            'steps', 'unclassified', 'secondary_link', 'tertiary_link'
        ], tags['highway']) AS highway,
        200 + list_position(['lane', 'track', 'opposite_lane', 'opposite'], tags['cycleway']) AS cycleway,
        300 + list_position(['grade1', 'grade2', 'grade3', 'grade4', 'grade5'], tags['tracktype']) AS tracktype
    FROM distinct_ways
),
roads AS (
    SELECT way_lines.*
    FROM way_lines JOIN way_classes USING (osm_id)
    WHERE coalesce(highway, cycleway) IS NOT NULL OR tags['tracktype'] IN ('lane', 'track', 'opposite_lane', 'opposite')
),
network_ways AS (
    SELECT profile AS network, osm_id, nodes FROM profile_ways UNION ALL SELECT 'routing', osm_id, nodes FROM roads
),
network_nodes AS (
    SELECT network, id, lon, lat
    FROM network_ways JOIN listings USING (osm_id)
    WHERE lon IS NOT NULL
    GROUP BY ALL
    HAVING bool_or(is_end) OR (network = 'routing' AND count(*) > 1)
),
segments AS (
    SELECT *, x1 - x0 AS dx, y1 - y0 AS dy,
        sum(abs(x1 - x0) + abs(y1 - y0)) OVER way AS walked, sum(step) OVER way AS run
    FROM (
        SELECT osm_id, pos, step, lag(lon) OVER way AS x0, lag(lat) OVER way AS y0, lon AS x1, lat AS y1
        FROM line_points
        WINDOW way AS (PARTITION BY osm_id ORDER BY pos)
    )
    WHERE step IS NOT NULL
    WINDOW way AS (PARTITION BY osm_id ORDER BY pos)
),
cut_points AS (
    SELECT DISTINCT ON (network, osm_id, v.id) network, osm_id, coalesce(p.lon, v.lon) AS x, coalesce(p.lat, v.lat) AS y
    FROM (
        SELECT DISTINCT network, osm_id, id, lon, lat
        FROM network_ways JOIN segments USING (osm_id) JOIN network_nodes USING (network)
        WHERE lon BETWEEN least(x0, x1) - 100 AND greatest(x0, x1) + 100 AND CASE
            WHEN (lon - x0)::HUGEINT * dx + (lat - y0) * dy <= 0 THEN (lon - x0) ** 2 + (lat - y0) ** 2 <= 10000
            WHEN (lon - x1)::HUGEINT * dx + (lat - y1) * dy >= 0 THEN (lon - x1) ** 2 + (lat - y1) ** 2 <= 10000
            ELSE (dx * (lat - y0) - dy * (lon - x0)) ** 2 <= 10000 * (dx ** 2 + dy ** 2) END
    ) v
    LEFT JOIN (SELECT osm_id AS way, pos, lon, lat FROM line_points) p
        ON p.way = v.osm_id AND (p.lon - v.lon) ** 2 + (p.lat - v.lat) ** 2 <= 10000
    ORDER BY (p.lon - v.lon) ** 2 + (p.lat - v.lat) ** 2, p.pos
),
stops AS (
    SELECT network, osm_id, x, y, walked - abs(x1 - x) - abs(y1 - y) AS along,
        min(run - sqrt((x1 - x) ** 2 + (y1 - y) ** 2)) AS reached
    FROM (
        SELECT network, x, y, segments.*
        FROM cut_points JOIN segments USING (osm_id)
        WHERE dx * (y - y0) = dy * (x - x0)
            AND abs(x - x0) + abs(x1 - x) + abs(y - y0) + abs(y1 - y) = abs(dx) + abs(dy)
        UNION ALL
        SELECT network, x0, y0, segments.* FROM network_ways JOIN segments USING (osm_id) WHERE run = step
        UNION ALL
        SELECT network, x1, y1, segments.* FROM network_ways JOIN segments USING (osm_id)
        QUALIFY pos = max(pos) OVER (PARTITION BY osm_id)
    )
    GROUP BY ALL
),
network_edges AS (
    SELECT p.network, osm_id, piece, s.id AS source, t.id AS target, length
    FROM (
        SELECT *, (row_number() OVER way)::INT AS piece, lead(x) OVER way AS x2, lead(y) OVER way AS y2,
            (lead(reached) OVER way - reached) / 1e7 AS length
        FROM stops
        WINDOW way AS (PARTITION BY network, osm_id ORDER BY along)
    ) p
    JOIN network_nodes s ON s.network = p.network AND (s.lon - x) ** 2 + (s.lat - y) ** 2 <= 10000
    JOIN network_nodes t ON t.network = p.network AND (t.lon - x2) ** 2 + (t.lat - y2) ** 2 <= 10000
)
