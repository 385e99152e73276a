"""Jobs that expose the intermediate build stages, from tag parsing and line assembly to snapping and splitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayweave.functions import tags as T
from wayweave.functions.geodesy import geodesic_length
from wayweave.functions.geometry import to_degrees, format_line, planar_length
from wayweave.operators import noding
from wayweave.operators.lines import assemble_lines, deduplicate_ways, interior_nodes
from wayweave.operators.network import build_lines_and_vertices
from wayweave.operators.profiles import (
    GENERAL_PROFILES,
    ROUTING,
    stage_lines,
    stage_ways,
)
from wayweave.operators.roads import build_road_vertex_table
from wayweave.sources.store import Store
from wayweave.sources.tables import read_map, read_table


def node_tag_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the tags of every tagged node, with the junction tag in a separate column."""
    tagged_nodes = noding.get_tagged_nodes(read_table(spark, data_dir, "map_nodes"))
    node_tags = Store(spark, output).replace(
        "node_tags",
        tagged_nodes.selectExpr(
            "id AS osm_id", "'N' AS osm_type", "tags['junction'] AS junction", "tags"
        ),
    )
    return node_tags.select(
        "osm_id",
        "osm_type",
        "junction",
        F.size("tags").alias("n_tags"),
        T.format_tags().alias("tags"),
    )


def assemble_way_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line geometry of every way that has one, with its length in degrees and metres."""
    nodes, ways = read_map(spark, data_dir)
    return assemble_lines(deduplicate_ways(ways, "nodes"), nodes).select(
        "osm_id",
        F.size("geom").alias("n_points"),
        format_line().alias("points"),
        F.expr("geom[0] = element_at(geom, -1) AS closed"),
        planar_length().alias("length"),
        geodesic_length().alias("length_m"),
    )


def stage_profile_ways(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the unsplit ways of the pedestrian, waterway and power profiles."""
    staged_ways = stage_ways(*read_map(spark, data_dir), GENERAL_PROFILES)
    return (
        Store(spark, output)
        .replace("ways", staged_ways, "network")
        .withColumn("length", planar_length())
        .selectExpr(
            "network AS profile",
            "osm_id",
            "original_source_node_id",
            "original_target_node_id",
            "size(geom) AS n_points",
            "length",
        )
    )


def classify_road_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the road class ID of every way that has one, with the tag key it was derived from."""
    ways = read_table(spark, data_dir, "map_ways")
    return (
        ways.select(F.expr("id AS osm_id"), T.road_class(ways.tags).alias("tag_id"))
        .filter("tag_id IS NOT NULL")
        .distinct()
        .select("osm_id", T.road_class_key(F.col("tag_id")).alias("tag_key"), "tag_id")
    )


def stage_routing_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routable ways with normalized one-way flags and speeds."""
    return stage_ways(*read_map(spark, data_dir), [ROUTING]).select(
        "osm_id",
        "name",
        "original_source_node_id",
        "original_target_node_id",
        F.concat_ws(",", interior_nodes().cast("array<string>")).alias(
            "internal_node_ids"
        ),
        "one_way",
        "oneway",
        "maxspeed_forward",
        "maxspeed_backward",
    )


def network_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the way endpoints of the pedestrian, waterway and power networks, with coordinates and tags."""
    nodes, ways = read_map(spark, data_dir)
    vertices = noding.find_vertices(stage_ways(nodes, ways, GENERAL_PROFILES))
    return noding.with_node_tags(vertices, nodes).select(
        F.expr("network AS profile"),
        "id",
        to_degrees("geom.lon").alias("lon"),
        to_degrees("geom.lat").alias("lat"),
        "n_way_ends",
        T.format_tags().alias("tags"),
    )


def routing_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the road network's vertices: way endpoints and nodes referenced more than once."""
    lines = stage_lines(*read_map(spark, data_dir), [ROUTING])
    return build_road_vertex_table(noding.find_vertices(lines)).drop("network", "geom")


def snap_vertices_to_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match road vertices to nearby roads and return the split point for each pair."""
    lines, vertices = build_lines_and_vertices(*read_map(spark, data_dir), [ROUTING])
    node_refs = lines.selectExpr(
        "osm_id", "explode(array_distinct(nodes)) AS vertex_id", "true AS listed"
    )
    return (
        noding.snap_vertices(lines, vertices)
        .join(node_refs, ["osm_id", "vertex_id"], "left")
        .selectExpr(
            "osm_id",
            "vertex_id",
            "distance",
            "listed IS NOT NULL AS listed",
            "snapped",
            "lon",
            "lat",
        )
    )


def split_routing_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split roads at their snapped vertices and return the resulting pieces."""
    pieces = noding.split_ways(
        *build_lines_and_vertices(*read_map(spark, data_dir), [ROUTING])
    )
    return pieces.filter("near_vertex").select(
        "osm_id",
        "piece",
        F.size("geom").alias("n_points"),
        format_line().alias("points"),
        planar_length().alias("length"),
    )
