WITH RECURSIVE
way_states AS (
    SELECT osm_id, false AS is_edited, tags FROM distinct_ways
    UNION ALL
    SELECT id, true, tags
    FROM (
        SELECT DISTINCT ON (id) *
        FROM (FROM map_ways UNION ALL BY NAME FROM way_changes)
        ORDER BY id, version DESC, change_id DESC NULLS FIRST
    ) winners
    WHERE op IS DISTINCT FROM 'delete' AND winners.nodes IS NOT NULL
),
road_states AS (
    SELECT osm_id, is_edited, [
        try_cast(floor(
            try_cast(regexp_extract(text, '^[[:space:]]*([-+.0-9eE]+)[[:space:]]*$', 1) AS DOUBLE) + 0.5
        ) AS INT)
        FOR text IN [
            coalesce(tags['maxspeed'], tags['maxspeed:forward'], '50'),
            coalesce(tags['maxspeed'], tags['maxspeed:backward'], '50')
        ]
    ] AS speeds
    FROM way_states
    WHERE tags['highway'] IN (
            'road', 'motorway', 'motorway_link', 'motorway_junction', 'trunk', 'trunk_link', 'primary',
            'primary_link', 'secondary', 'tertiary', 'residential', 'living_street', 'service', 'track',
            'pedestrian', 'services', 'bus_guideway', 'path', 'cycleway', 'footway', 'bridleway', 'byway',
            'steps', 'unclassified', 'secondary_link', 'tertiary_link'
        )
        OR tags['cycleway'] IN ('lane', 'track', 'opposite_lane', 'opposite')
        OR tags['tracktype'] IN ('grade1', 'grade2', 'grade3', 'grade4', 'grade5')
),
usual_arcs AS (
    SELECT osm_id, 1 AS direction, source AS tail, target AS head, cost_s AS seconds FROM legacy_edges
    UNION ALL
    SELECT osm_id, 2, target, source, reverse_cost_s FROM legacy_edges
),
arcs AS MATERIALIZED (
    SELECT false AS is_edited, tail, head, seconds FROM usual_arcs
    UNION ALL
    SELECT true, tail, head, seconds * CASE
        WHEN was.speeds[direction] > 0 AND now.speeds[direction] > 0 THEN was.speeds[direction] / now.speeds[direction]
        ELSE 1 END
    FROM usual_arcs
    LEFT JOIN (FROM road_states WHERE NOT is_edited) was ON was.osm_id = usual_arcs.osm_id
    LEFT JOIN (FROM road_states WHERE is_edited) now ON now.osm_id = was.osm_id
    WHERE was.osm_id IS NULL OR now.osm_id IS NOT NULL
),
trips AS MATERIALIZED (
    SELECT DISTINCT trial, a.id AS origin, b.id AS node
    FROM route_requests
    JOIN legacy_vertices a ON a.osm_id = from_node
    JOIN legacy_vertices b ON b.osm_id = to_node
    WHERE from_node != to_node
),
reached(is_edited, origin, node, total) USING KEY (is_edited, origin, node) AS (
    SELECT unnest([false, true]), origin, origin, 0::DOUBLE FROM (SELECT DISTINCT origin FROM trips)
    UNION ALL
    SELECT here.is_edited, here.origin, head, min(here.total + seconds)
    FROM reached here
    JOIN arcs ON arcs.is_edited = here.is_edited AND tail = here.node AND seconds >= 0 AND head IS NOT NULL
    LEFT JOIN recurring.reached known
        ON known.is_edited = here.is_edited AND known.origin = here.origin AND known.node = head
    WHERE known.total IS NULL OR here.total + seconds < known.total
    GROUP BY here.is_edited, here.origin, head
)
SELECT trial, min(total) FILTER (NOT is_edited) AS usual_seconds, min(total) FILTER (is_edited) AS seconds,
    round(seconds - usual_seconds, 6) AS delay
FROM trips JOIN reached USING (origin, node)
GROUP BY trial
