SELECT *
FROM (
    SELECT 'distance' AS metric, gid, true AS forward, source AS src, target AS dst, cost AS weight FROM legacy_edges
    UNION ALL SELECT 'distance', gid, false, target, source, reverse_cost FROM legacy_edges
    UNION ALL SELECT 'time', gid, true, source, target, cost_s FROM legacy_edges
    UNION ALL SELECT 'time', gid, false, target, source, reverse_cost_s FROM legacy_edges
)
WHERE src IS NOT NULL AND dst IS NOT NULL AND weight >= 0
