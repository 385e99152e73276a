WITH
links AS (
    SELECT DISTINCT osm_id, least(id, nodes[pos + 1]) AS low, greatest(id, nodes[pos + 1]) AS high
    FROM roads JOIN listings USING (osm_id)
    WHERE id != nodes[pos + 1]
),
counted AS (SELECT *, count(*) OVER (PARTITION BY osm_id) AS n_links FROM links)
SELECT
    a.osm_id AS way_a,
    b.osm_id AS way_b,
    count(*)::INT AS n_shared,
    count(*) = max(greatest(a.n_links, b.n_links)) AS identical
FROM counted a JOIN counted b USING (low, high)
WHERE a.osm_id < b.osm_id
GROUP BY way_a, way_b
