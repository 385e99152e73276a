"""Jobs that run spatial queries on networks and prepare their geometry for map viewers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayweave.functions import geometry as G
from wayweave.functions.simplify import simplify_line
from wayweave.functions.tags import is_flag_set
from wayweave.operators.boxes import join_overlapping_boxes, filter_valid_boxes
from wayweave.operators.grid import find_nearest_ways, find_intersecting_pairs
from wayweave.operators.lines import explode_segments
from wayweave.operators.network import (
    NODE_ID_NAMES,
    build_network,
    build_lines_and_vertices,
)
from wayweave.operators.noding import EDGE_KEY, find_vertices, split_ways
from wayweave.operators.profiles import (
    ALL_PROFILES,
    PEDESTRIAN,
    ROUTING,
    WATERWAY,
    stage_lines,
)
from wayweave.scratch import materialize, resolve_output_folder
from wayweave.session import run_concurrently
from wayweave.sources.export import export_wkb, export_wkt
from wayweave.sources.spatial import scan_intersecting_tiles, write_spatial
from wayweave.sources.store import Store
from wayweave.sources.tables import read_map, read_table


def edges_in_boxes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the road edges in spatial order and return those whose geometry intersects each search box."""
    edges = build_network(*read_map(spark, data_dir), [ROUTING]).edges
    box_min = G.Point("box_min_lon", "box_min_lat")
    box_max = G.Point("box_max_lon", "box_max_lat")
    is_contained = "min_lon >= box_min_lon AND min_lat >= box_min_lat AND max_lon <= box_max_lon AND max_lat <= box_max_lat"
    return (
        _write_and_query_boxes(
            Store(spark, output), data_dir, "edges", edges.withColumns(G.line_bounds())
        )
        .filter(F.expr(is_contained) | G.line_intersects_box("geom", box_min, box_max))
        .selectExpr("box_id", *EDGE_KEY, f"{is_contained} AS inside")
    )


def vertices_in_boxes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the vertices of all four networks in spatial order and return those in each search box."""
    vertices = find_vertices(stage_lines(*read_map(spark, data_dir), ALL_PROFILES))
    bounds = (
        f"geom.{axis} AS {bound}_{axis}"
        for bound in ("min", "max")
        for axis in ("lon", "lat")
    )
    matches = _write_and_query_boxes(
        Store(spark, output),
        data_dir,
        "vertices",
        vertices.selectExpr("network", "id", *bounds),
    )
    return matches.selectExpr(
        "box_id", "network", "id", "min_lon AS lon", "min_lat AS lat"
    )


def snap_places_to_paths(
    spark: SparkSession, data_dir: str, max_distance: int = 10_000
) -> DataFrame:
    """Find the nearest walkable way to each amenity, if there is one within ``max_distance`` coordinate units."""
    nodes, ways = read_map(spark, data_dir)
    amenities = nodes.selectExpr(
        "id", "tags['amenity'] AS amenity", "lon", "lat"
    ).filter("amenity IS NOT NULL")
    distinct_amenities, path_segments = run_concurrently(
        spark,
        lambda: materialize(amenities.distinct()),
        lambda: materialize(
            explode_segments(stage_lines(nodes, ways, [PEDESTRIAN]), "osm_id")
        ),
    )
    return distinct_amenities.select("id", "amenity").join(
        find_nearest_ways(distinct_amenities, path_segments, max_distance), "id", "left"
    )


def road_water_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return intersecting road-waterway pairs, flagging whether they share a node and whether a bridge is tagged."""
    staged_lines = materialize(
        stage_lines(*read_map(spark, data_dir), [ROUTING, WATERWAY], with_tags=True)
        .withColumn("bridge", is_flag_set(F.col("tags"), "bridge"))
        .selectExpr(
            "network",
            "osm_id",
            "geom",
            "located.id AS known",
            "bridge",
            "tags['waterway'] AS waterway",
        )
    )
    roads, waterways = (
        staged_lines.filter(staged_lines.network == profile.name)
        for profile in (ROUTING, WATERWAY)
    )
    return (
        find_intersecting_pairs(
            explode_segments(roads, "osm_id"), explode_segments(waterways, "osm_id")
        )
        .filter("osm_id != other_osm_id")
        .selectExpr("osm_id AS road_id", "other_osm_id AS water_id")
        .distinct()
        .join(
            roads.selectExpr("osm_id AS road_id", "known AS road_nodes", "bridge"),
            "road_id",
        )
        .join(
            waterways.selectExpr(
                "osm_id AS water_id", "known AS water_nodes", "waterway"
            ),
            "water_id",
        )
        .selectExpr(
            "road_id",
            "water_id",
            "arrays_overlap(road_nodes, water_nodes) AS shared_node",
            "bridge",
            "waterway",
        )
    )


def simplify_edge_lines(
    spark: SparkSession, data_dir: str, tolerance: int = 500
) -> DataFrame:
    """Simplify the geometry of each road piece, preserving both endpoints and therefore every junction."""
    return (
        split_ways(*build_lines_and_vertices(*read_map(spark, data_dir), [ROUTING]))
        .filter("near_vertex")
        .withColumn("kept", simplify_line("geom", tolerance))
        .withColumn("points", G.format_line("kept"))
        .selectExpr(
            "osm_id",
            "piece",
            "size(geom) AS n_before",
            "size(kept) AS n_after",
            "points",
        )
    )


def export_edge_geometry(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the pedestrian network to new ``wkt`` and ``wkb`` directories, and read both back."""
    edges = build_network(
        *read_map(spark, data_dir), [PEDESTRIAN], with_tags=True
    ).edges
    edges = materialize(
        edges.select(*EDGE_KEY, "tags", "geom").withColumnsRenamed(NODE_ID_NAMES)
    )
    output_dir = resolve_output_folder(spark, output)
    wkt_edges, wkb_edges = run_concurrently(
        spark,
        lambda: export_wkt(edges, f"{output_dir}/wkt"),
        lambda: export_wkb(edges, f"{output_dir}/wkb"),
    )
    join_keys = [NODE_ID_NAMES.get(name, name) for name in EDGE_KEY]
    return wkt_edges.join(wkb_edges.drop("tags_json"), join_keys).selectExpr(
        *join_keys, "wkt", "hex(wkb) AS wkb_hex", "tags_json"
    )


def _write_and_query_boxes(
    store: Store, data_dir: str, table: str, df: DataFrame
) -> DataFrame:
    write_spatial(store, table, df)
    boxes = filter_valid_boxes(read_table(store.spark, data_dir, "search_boxes"))
    return join_overlapping_boxes(scan_intersecting_tiles(store, table, boxes), boxes)
