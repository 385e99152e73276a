"""Approximation jobs that trade a bounded error for much less computation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayweave.functions.geodesy import geodesic_length
from wayweave.functions.geometry import planar_length
from wayweave.operators.graph.cells import partition_graph
from wayweave.operators.graph.estimates import (
    estimate_betweenness,
    estimate_route_costs,
)
from wayweave.operators.graph.overlay import ROUTING_CELL_EDGES
from wayweave.operators.network import build_network
from wayweave.operators.noding import EDGE_KEY
from wayweave.operators.profiles import ALL_PROFILES, ROUTING
from wayweave.operators.weights import as_graph
from wayweave.sources.tables import read_map, read_requests

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# HyperLogLog distinct counts use 2 ** 14 buckets, for a standard error of 0.8%.
_SKETCH_BITS = 14


def approx_edge_length_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Compute approximate quantiles of edge length, in metres, for each network."""
    quantiles = F.percentile_approx(
        geodesic_length(), [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    return (
        build_network(*read_map(spark, data_dir), ALL_PROFILES)
        .edges.groupBy("network")
        .agg(
            F.expr("count(*) AS n_edges"),
            quantiles.alias("length_m"),
            F.lit(list(percents)).alias("pct"),
        )
        .selectExpr("network", "n_edges", "inline(arrays_zip(pct, length_m))")
        .select("network", "pct", "n_edges", "length_m")
    )


def approx_tag_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag key with approximate distinct counts of its values and editors, to help define profiles."""
    nodes, ways = (
        df.selectExpr(f"'{element_type}' AS element", "id", "user_id", "tags")
        for element_type, df in zip(("node", "way"), read_map(spark, data_dir))
    )
    return (
        nodes.union(ways)
        .filter("size(tags) > 0")
        .dropDuplicates(["element", "id"])
        .selectExpr("element", "user_id", "explode(tags) AS (tag_key, tag_value)")
        .groupBy("element", "tag_key")
        .agg(
            F.expr("count(*) AS n_elements"),
            # Hash the values first because the HLL sketch ignores empty strings.
            F.expr(
                f"hll_sketch_estimate(hll_sketch_agg(xxhash64(tag_value), {_SKETCH_BITS})) AS n_values"
            ),
            F.expr(
                f"hll_sketch_estimate(hll_sketch_agg(user_id, {_SKETCH_BITS})) AS n_editors"
            ),
        )
    )


def approx_route_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the road distance in metres for each routable request, as an upper bound within 20% of the true value."""
    edges = build_network(*read_map(spark, data_dir), [ROUTING]).edges
    graph = partition_graph(
        as_graph(edges, geodesic_length(), "cost"), ROUTING_CELL_EDGES
    )
    estimates = estimate_route_costs(graph, read_requests(spark, data_dir))
    return estimates.selectExpr(
        "trial", "from_node", "to_node", "estimate AS estimate_m"
    )


def approx_edge_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each road edge's betweenness: the fraction of shortest paths in its connected component that use it."""
    edges = build_network(*read_map(spark, data_dir), [ROUTING]).edges
    graph = partition_graph(
        as_graph(edges, planar_length(), "cost", keep=["osm_id", "piece"]),
        ROUTING_CELL_EDGES,
    )
    return estimate_betweenness(graph).select(*EDGE_KEY, "share")
