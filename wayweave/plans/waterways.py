"""Waterway network jobs: watersheds, river systems and river size metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayweave.functions.geodesy import geodesic_length
from wayweave.functions.geometry import planar_length
from wayweave.operators import rivers
from wayweave.operators.catchments import index_catchments, look_up_catchments
from wayweave.operators.graph.cells import partition_graph
from wayweave.operators.graph.components import with_islands
from wayweave.operators.graph.search import find_reachable
from wayweave.operators.graph.strong import with_zones
from wayweave.operators.graph.trees import spanning_trees
from wayweave.operators.network import (
    NODE_ID_NAMES,
    build_network,
    write_profile_networks,
)
from wayweave.operators.noding import EDGE_KEY
from wayweave.operators.profiles import WATERWAY
from wayweave.operators.skew import with_group_aggregates
from wayweave.operators.weights import as_graph
from wayweave.scratch import materialize
from wayweave.sources.store import Store
from wayweave.sources.tables import read_map, read_roots


def outlet_watersheds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the waterway network and the upstream shortest-path tree of each outlet."""
    store = Store(spark, output)
    edges = write_profile_networks(store, *read_map(spark, data_dir), [WATERWAY]).edges
    graph_edges = edges.selectExpr(
        "id", "source_node_id AS source", "target_node_id AS target", "geom"
    )
    graph = partition_graph(as_graph(graph_edges, planar_length(), edge="id"))
    trees = rivers.compute_watershed(graph, read_roots(spark, data_dir, "outlet"))
    watersheds = store.replace(
        "watersheds", trees.withColumnRenamed("edge", "id").join(edges, "id")
    )
    return watersheds.select(
        "root", "source_node_id", "target_node_id", "osm_id", "piece", "agg_cost"
    )


def full_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every waterway edge that drains to each outlet, including all channels of braided rivers."""
    graph = partition_graph(_build_waterway_graph(spark, data_dir, planar_length()))
    edges = rivers.compute_catchment(graph, read_roots(spark, data_dir, "outlet"))
    return edges.selectExpr("root", *EDGE_KEY, "cost AS length").withColumnsRenamed(
        NODE_ID_NAMES
    )


def build_catchment_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the waterway network and its upstream reachability index, and return the index.

    ``ranges`` holds comma-separated ``low-high`` label ranges covering a vertex and all its upstream vertices.
    """
    store = Store(spark, output)
    write_profile_networks(store, *read_map(spark, data_dir), [WATERWAY])
    formatted_ranges = F.expr(
        "array_join(transform(ranges, range -> concat(range.low, '-', range.high)), ',')"
    )
    return index_catchments(store).withColumn("ranges", formatted_ranges)


def indexed_catchments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the same rows as :func:`full_catchments`, using the index from :func:`build_catchment_index`."""
    store = Store(spark, output)
    build_catchment_index(spark, data_dir, store.location)
    edges = look_up_catchments(store, read_roots(spark, data_dir, "outlet"))
    return edges.select(
        "root",
        "osm_id",
        "piece",
        *NODE_ID_NAMES.values(),
        planar_length().alias("length"),
    )


def waterway_spanning_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum spanning tree of each river system with an outlet, in depth-first order."""
    graph = partition_graph(_build_waterway_graph(spark, data_dir, planar_length()))
    return spanning_trees(graph, read_roots(spark, data_dir, "outlet")).drop("edge")


def downstream_mouths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the river mouths reachable from each vertex, with the downstream distance to each in metres."""
    graph = partition_graph(_build_waterway_graph(spark, data_dir, geodesic_length()))
    mouths = (
        rivers.find_springs_and_mouths(graph.edges)
        .filter("is_mouth")
        .selectExpr("id AS root")
    )
    return find_reachable(graph.backwards(), mouths).selectExpr(
        "node AS id", "root AS mouth", "agg_cost AS distance_m"
    )


def river_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each connected river system: size, spring and mouth counts, and longest named river."""
    edges = build_network(*read_map(spark, data_dir), [WATERWAY], with_tags=True).edges
    edges = materialize(
        with_islands(as_graph(edges, geodesic_length(), keep=["tags['name'] AS name"]))
    )
    vertex_counts = (
        rivers.find_springs_and_mouths(edges, "island")
        .groupBy("island")
        .agg(
            F.expr("count(*) AS n_vertices"),
            F.expr("count_if(is_spring) AS n_springs"),
            F.expr("count_if(is_mouth) AS n_mouths"),
        )
    )
    return (
        edges.groupBy("island", "name")
        .agg(F.expr("count(*) AS n_edges"), F.expr("sum(cost) AS length_m"))
        .groupBy("island")
        .agg(
            F.expr("sum(n_edges) AS n_edges"),
            F.expr("sum(length_m) AS length_m"),
            # Round to micrometres so that floating-point summation order does not affect ties.
            F.expr(
                "min(struct(name IS NULL, -round(length_m, 6), name)).name AS main_name"
            ),
        )
        .join(vertex_counts, "island")
        .selectExpr(
            "island AS system_id",
            "n_vertices",
            "n_edges",
            "length_m",
            "n_springs",
            "n_mouths",
            "main_name",
        )
    )


def waterway_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges in directed cycles. A cycle suggests that one of its edges is mapped in the wrong direction."""
    edges_with_zones = with_zones(
        partition_graph(_build_waterway_graph(spark, data_dir))
    )
    loop_edges = materialize(
        edges_with_zones.filter("source_zone = target_zone").selectExpr(
            *EDGE_KEY, "source_zone AS loop_id"
        )
    )
    edges_with_counts = with_group_aggregates(
        loop_edges, "loop_id", "osm_id", "count(*) AS n_edges"
    )
    return edges_with_counts.select(*EDGE_KEY, "loop_id", "n_edges").withColumnsRenamed(
        NODE_ID_NAMES
    )


def stream_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Strahler order of each waterway vertex, starting from 1 at the headwaters."""
    return rivers.strahler_order(
        partition_graph(_build_waterway_graph(spark, data_dir))
    )


def flow_accumulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's upstream waterway length in metres, divided at forks, as a proxy for river size."""
    graph = partition_graph(_build_waterway_graph(spark, data_dir, geodesic_length()))
    return rivers.accumulated_cost(graph).withColumnRenamed(
        "upstream_cost", "upstream_m"
    )


def approx_upstream_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the watershed size of every vertex without enumerating the watersheds."""
    return rivers.estimate_upstream_size(
        partition_graph(_build_waterway_graph(spark, data_dir))
    )


def _build_waterway_graph(
    spark: SparkSession, data_dir: str, cost: Column | str = "0"
) -> DataFrame:
    return as_graph(
        build_network(*read_map(spark, data_dir), [WATERWAY]).edges,
        cost,
        keep=["osm_id", "piece"],
    )
