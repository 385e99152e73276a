"""Jobs that analyze the topology and coverage of built networks."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayweave.functions.geodesy import geodesic_length
from wayweave.operators import connectivity
from wayweave.operators.lines import explode_segments
from wayweave.operators.network import build_network
from wayweave.operators.profiles import (
    ALL_PROFILES,
    PEDESTRIAN,
    ROUTING,
    Profile,
    stage_lines,
)
from wayweave.operators.regions import assign_regions
from wayweave.operators.weights import explode_edge_endpoints
from wayweave.scratch import materialize
from wayweave.session import run_concurrently
from wayweave.sources.store import Store
from wayweave.sources.tables import read_map


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the degree of each road vertex and whether it is a dead end or a junction."""
    return connectivity.compute_degrees(
        build_network(*read_map(spark, data_dir), [ROUTING])
    )


def network_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the pedestrian and road networks, to identify disconnected areas."""

    def compute_components(profile: Profile) -> DataFrame:
        edges = build_network(*read_map(spark, data_dir), [profile]).edges
        return connectivity.compute_component_sizes(edges).select(
            F.lit(profile.name).alias("network"), "*"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(compute_components, p) for p in (PEDESTRIAN, ROUTING))
        ),
    )


def merge_edge_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract the road network to one row per chain of edges between junctions."""
    return connectivity.merge_chains(
        build_network(*read_map(spark, data_dir), [ROUTING]).edges
    )


def partition_road_network(
    spark: SparkSession, data_dir: str, output: str | None = None, n_regions: int = 16
) -> DataFrame:
    """Write the road network partitioned into balanced regions, store cut edges separately, and return the vertices."""
    network = build_network(*read_map(spark, data_dir), [ROUTING])
    edges = materialize(network.edges)
    regions = assign_regions(network.vertices, edges, n_regions)
    edges = edges.join(regions.toDF("source", "region_id"), "source")
    edges = edges.join(regions.toDF("target", "target_region_id"), "target")
    with Store(spark, output).transaction() as transaction:
        cut_edges, _ = run_concurrently(
            spark,
            lambda: transaction.replace(
                "cut_edges", edges.filter("region_id != target_region_id")
            ),
            lambda: transaction.replace(
                "edges", edges.filter("region_id = target_region_id"), "region_id"
            ),
        )
        boundary_vertices = (
            explode_edge_endpoints(cut_edges)
            .selectExpr("id", "true AS border")
            .distinct()
        )
        vertices = (
            network.vertices.join(regions, "id")
            .join(boundary_vertices, "id", "left")
            .fillna(False, ["border"])
        )
        return transaction.replace("vertices", vertices, "region_id").select(
            "id", "region_id", "border"
        )


def network_length_by_tile(
    spark: SparkSession, data_dir: str, tile_units: int = 1_000_000
) -> DataFrame:
    """Return the way count, segment count and length in metres per network and tile.

    Each segment is assigned to the tile containing its start point.
    """
    return (
        explode_segments(
            stage_lines(*read_map(spark, data_dir), ALL_PROFILES), "network", "osm_id"
        )
        .selectExpr(
            "network",
            "osm_id",
            f"int(floor(ax / {tile_units})) AS tile_x",
            f"int(floor(ay / {tile_units})) AS tile_y",
            "array(struct(ax AS lon, ay AS lat), struct(bx AS lon, by AS lat)) AS geom",
        )
        .groupBy("network", "tile_x", "tile_y")
        .agg(
            F.expr("count(DISTINCT osm_id) AS n_ways"),
            F.expr("count(*) AS n_segments"),
            F.sum(geodesic_length()).alias("length_m"),
        )
    )


def editor_network_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nodes used by the road network per last editor, to help detect bulk imports."""
    nodes, ways = read_map(spark, data_dir)
    network = build_network(nodes, ways, [ROUTING])
    road_nodes = (
        network.ways.selectExpr("explode(nodes) AS id", "int(NULL) AS cnt")
        .union(connectivity.compute_degrees(network).select("id", "cnt"))
        .groupBy("id")
        .agg(F.expr("max(cnt) AS cnt"), F.expr("true AS is_on_road"))
    )
    return (
        nodes.select("id", "user_id", "edited_at")
        .dropDuplicates(["id"])
        .join(road_nodes, "id", "left")
        .groupBy("user_id")
        .agg(
            F.expr("count(*) AS n_nodes"),
            F.expr("count(is_on_road) AS n_road_nodes"),
            F.expr("count(cnt) AS n_vertices"),
            F.expr("count_if(cnt = 1) AS n_dead_ends"),
            F.expr("max(edited_at) AS last_edit"),
        )
    )
