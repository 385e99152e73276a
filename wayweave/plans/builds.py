"""Jobs that build networks from the map snapshot and write them to the store."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayweave.functions.geometry import planar_length
from wayweave.operators.network import (
    network_table,
    write_profile_networks,
    write_road_network,
    write_rule_networks,
)
from wayweave.operators.profiles import (
    ALL_PROFILES,
    PEDESTRIAN,
    POWER,
    WATERWAY,
    Profile,
)
from wayweave.operators.resumable import STAGES, build_missing_stages
from wayweave.sources.store import Store
from wayweave.sources.tables import read_map, read_table

ROAD_EDGE_COLUMNS = (
    "gid osm_id piece tag_id length length_m name source target source_osm target_osm cost reverse_cost "
    "cost_s reverse_cost_s rule one_way oneway x1 y1 x2 y2 maxspeed_forward maxspeed_backward priority"
).split()

_CORRECTED_EDGE_COLUMNS = (
    "gid osm_id piece tag_id source target one_way maxspeed_forward maxspeed_backward "
    "length_m cost reverse_cost cost_s reverse_cost_s"
).split()


def build_edge_report(edges: DataFrame) -> DataFrame:
    """Report the stored edges of general networks, replacing each geometry with its point count and length."""
    return edges.withColumn("length", planar_length()).selectExpr(
        "network AS profile",
        "id",
        "osm_id",
        "piece",
        "source_node_id",
        "target_node_id",
        "size(geom) AS n_points",
        "length",
    )


def build_profile_networks(
    spark: SparkSession,
    data_dir: str,
    profiles: Sequence[Profile],
    output: str | None = None,
) -> DataFrame:
    """Write the ways, vertices and edges of the given general profiles, and report the edges."""
    return build_edge_report(
        write_profile_networks(
            Store(spark, output), *read_map(spark, data_dir), profiles
        ).edges
    )


def build_pedestrian_network(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pedestrian network and report its edges."""
    return build_profile_networks(spark, data_dir, [PEDESTRIAN], output).drop("profile")


def build_waterway_network(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the waterway network and report its edges, which point downstream."""
    return build_profile_networks(spark, data_dir, [WATERWAY], output).drop("profile")


def build_power_network(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the power line network and report its edges."""
    return build_profile_networks(spark, data_dir, [POWER], output).drop("profile")


def build_custom_networks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a network for every profile in the rule table in a single pass, and report the edges."""
    rules = read_table(spark, data_dir, "profile_rules")
    return build_edge_report(
        write_rule_networks(
            Store(spark, output), *read_map(spark, data_dir), rules
        ).edges
    )


def build_routing_network(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the standard road network and report its edges with lengths, speeds and costs."""
    network = write_road_network(Store(spark, output), *read_map(spark, data_dir))
    return network.edges.selectExpr(*ROAD_EDGE_COLUMNS)


def build_corrected_routing_network(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a network for vehicle routing, with road classes, one edge per piece and one-way restrictions."""
    network = write_road_network(
        Store(spark, output), *read_map(spark, data_dir), corrected=True
    )
    return network.edges.selectExpr(*_CORRECTED_EDGE_COLUMNS)


def build_network_by_node_id(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a road network whose ways are connected only at shared node ids."""
    network = write_road_network(
        Store(spark, output), *read_map(spark, data_dir), by_node_id=True
    )
    return network.edges.selectExpr(
        "gid", "osm_id", "piece", "source", "target", "size(geom) AS n_nodes", "length"
    )


def resume_network_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build all four networks through the vertices stage, resume to completion, and report table statistics.

    If ``output`` contains an interrupted build, its committed stages are reused.
    """
    nodes, ways = read_map(spark, data_dir)
    store = Store(spark, output)
    build_missing_stages(store, nodes, ways, ALL_PROFILES, last_stage="vertices")
    store = Store(spark, store.location)
    build_missing_stages(store, nodes, ways, ALL_PROFILES)

    length = planar_length()
    table_stats = [
        store.namespace(profile.name)
        .read(network_table(profile.name, stage))
        .withColumn("length", F.lit(0.0) if stage == "vertices" else length)
        .selectExpr(
            f"'{profile.name}' AS network",
            f"'{stage}' AS stage",
            "count(*) AS n_rows",
            "coalesce(sum(length), 0D) AS total_length",
        )
        for profile in ALL_PROFILES
        for stage in STAGES
    ]
    return reduce(DataFrame.union, table_stats)
