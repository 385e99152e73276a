"""Data quality jobs for input tables and built networks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayweave.functions import tags as T
from wayweave.functions.geodesy import geodesic_length
from wayweave.operators import faults, noding, repair
from wayweave.operators.keys import find_key_violations
from wayweave.operators.lines import deduplicate_ways, locate_nodes
from wayweave.operators.network import build_network, build_lines_and_vertices
from wayweave.operators.profiles import (
    ALL_PROFILES,
    GENERAL_PROFILES,
    ROUTING,
    WATERWAY,
    stage_lines,
)
from wayweave.scratch import materialize
from wayweave.session import run_concurrently
from wayweave.sources.store import Store
from wayweave.sources.tables import read_map, read_table

TABLE_KEYS = {
    "map_nodes": "id",
    "map_ways": "id",
    "legacy_vertices": "id",
    "legacy_edges": "gid",
    "route_requests": "trial",
    "search_roots": "root",
}


def check_table_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate primary keys in the input tables."""
    reports = (
        find_key_violations(read_table(spark, data_dir, table), [key]).selectExpr(
            f"'{table}' AS table_name", f"{key} AS key_value", "problem", "n_rows"
        )
        for table, key in TABLE_KEYS.items()
    )
    return reduce(DataFrame.union, reports)


def broken_way_references(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report ways that reference missing nodes or have no valid line, and write the latter to a quarantine table."""
    nodes, ways = read_map(spark, data_dir)
    endpoints_resolved = "get(located, 0).pos <=> 0 AND try_element_at(located, -1).pos <=> size(nodes) - 1"
    invalid_ways = materialize(
        locate_nodes(deduplicate_ways(ways, "nodes", "tags"), nodes)
        .selectExpr(
            "osm_id",
            "size(nodes) AS n_refs",
            "size(nodes) - size(located) AS n_unknown",
            f"size(nodes) > 0 AND NOT ({endpoints_resolved}) AS end_unknown",
            "size(geom) > 1 AS has_line",
            "nodes",
            "tags",
        )
        .filter("n_unknown > 0 OR NOT has_line")
    )
    Store(spark, output).replace(
        "quarantined_ways", invalid_ways.filter("NOT has_line")
    )
    return invalid_ways.drop("nodes", "tags")


def validate_network_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ways in any of the four networks with a piece that does not map to exactly one edge."""
    return (
        noding.split_ways(
            *build_lines_and_vertices(*read_map(spark, data_dir), ALL_PROFILES)
        )
        .selectExpr(*noding.WAY_KEY, "size(sources) * size(targets) AS n_links")
        .groupBy(*noding.WAY_KEY)
        .agg(
            F.expr("int(count(*)) AS n_pieces"),
            F.expr("int(count_if(n_links = 0)) AS n_lost"),
            F.expr("int(count_if(n_links > 1)) AS n_multiplied"),
            F.expr("int(sum(n_links)) AS n_edges"),
        )
        .filter("n_lost > 0 OR n_multiplied > 0")
    )


def dead_end_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report road dead ends that slightly undershoot or overshoot another road."""
    return (
        faults.find_dead_end_gaps(build_network(*read_map(spark, data_dir), [ROUTING]))
        .groupBy("vertex_id", "osm_id", "own_way")
        .agg(F.expr("min(distance) AS distance"))
    )


def twin_vertex_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report clusters of road vertices within snapping tolerance of each other, which cause duplicate edges."""
    return faults.cluster_duplicate_vertices(
        materialize(
            noding.find_vertices(stage_lines(*read_map(spark, data_dir), [ROUTING]))
        )
    )


def unjoined_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report roads that cross without a junction, distinguishing bridges and tunnels from likely errors."""
    return (
        faults.find_crossing_segments(
            materialize(
                stage_lines(*read_map(spark, data_dir), [ROUTING], with_tags=True)
            )
        )
        .groupBy(F.expr("osm_id AS way_a"), F.expr("other_osm_id AS way_b"))
        .agg(
            F.expr("int(count(*)) AS n_crossings"),
            F.expr("bool_or(separated) AS separated"),
        )
    )


def missed_junctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shared nodes that are not vertices in the general networks because no way ends at them."""
    node_refs = materialize(
        stage_lines(*read_map(spark, data_dir), GENERAL_PROFILES)
        .selectExpr(
            "network AS profile",
            "osm_id",
            "size(nodes) - 1 AS last_pos",
            "inline(located)",
        )
        .selectExpr("profile", "id", "osm_id", "pos = 0 OR pos = last_pos AS is_end")
    )
    shared_interior_nodes = (
        node_refs.groupBy("profile", "id")
        .agg(F.expr("min(osm_id) < max(osm_id) AND NOT bool_or(is_end) AS is_missed"))
        .filter("is_missed")
    )
    return (
        node_refs.join(shared_interior_nodes, ["profile", "id"], "left_semi")
        .groupBy("profile", "id")
        .agg(F.expr("sort_array(collect_set(osm_id)) AS ways"))
        .selectExpr(
            "profile", "id", "size(ways) AS n_ways", "array_join(ways, ',') AS way_ids"
        )
    )


def overlapping_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report roads that overlap along the same nodes."""
    return faults.find_shared_links(stage_lines(*read_map(spark, data_dir), [ROUTING]))


def unread_road_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report speed and one-way tag values that the road build cannot use, with the way count for each."""
    tag_keys = ("oneway", *T.SPEED_KEYS)
    stack_args = ", ".join(f"'{key}', tags['{key}']" for key in tag_keys)
    value = F.col("tag_value")
    return (
        stage_lines(*read_map(spark, data_dir), [ROUTING], with_tags=True)
        .selectExpr(
            "osm_id", f"stack({len(tag_keys)}, {stack_args}) AS (tag_key, tag_value)"
        )
        .filter(value.isNotNull())
        .filter(
            F.when(F.expr("tag_key = 'oneway'"), T.oneway_code(value) == 0).otherwise(
                T.parse_speed(value) <= 0
            )
        )
        .groupBy("tag_key", "tag_value")
        .agg(F.expr("count(*) AS n_ways"), F.expr("min(osm_id) AS example_way"))
    )


def repair_network_topology(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write repaired road and waterway networks and return each edge with the repair applied, if any.

    For roads, connect at-grade crossings, close small gaps and merge duplicate vertices. Reverse
    waterways that appear to be digitized in the wrong direction.
    """
    nodes, ways = read_map(spark, data_dir)
    next_node_id = nodes.selectExpr("coalesce(max(id), 0) + 1").first()[0]
    roads, waterways = run_concurrently(
        spark,
        lambda: repair.repair_roads(
            build_network(nodes, ways, [ROUTING], with_tags=True), next_node_id
        ),
        lambda: repair.repair_waterways(build_network(nodes, ways, [WATERWAY]).edges),
    )
    edges = roads.union(waterways).withColumn("length_m", geodesic_length())
    return Store(spark, output).replace("edges", edges, "network").drop("geom")
