SELECT
    osm_id,
    CASE WHEN highway IS NOT NULL THEN 'highway' WHEN cycleway IS NOT NULL THEN 'cycleway' ELSE 'tracktype' END AS tag_key,
    coalesce(highway, cycleway, tracktype)::INT AS tag_id
FROM way_classes
WHERE tag_id IS NOT NULL
