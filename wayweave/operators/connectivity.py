"""Network connectivity analysis: vertex degrees, connected components and edge chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayweave.functions.geodesy import geodesic_length
from wayweave.operators.graph.components import connected_components, with_islands
from wayweave.operators.network import Network
from wayweave.operators.noding import EDGE_KEY
from wayweave.operators.skew import with_group_aggregates
from wayweave.operators.weights import as_graph, explode_edge_endpoints
from wayweave.scratch import materialize


def compute_degrees(network: Network) -> DataFrame:
    """Return ``id, ein, eout, cnt, kind`` per vertex, using each edge's digitized direction. Self-loops count twice."""
    kind_sql = "CASE cnt WHEN 0 THEN 'isolated' WHEN 1 THEN 'dead_end' WHEN 2 THEN 'through' ELSE 'junction' END AS kind"
    return (
        explode_edge_endpoints(network.edges)
        .union(network.vertices.selectExpr("id", "NULL"))
        .groupBy("id")
        .agg(
            F.expr("int(count_if(NOT starts)) AS ein"),
            F.expr("int(count_if(starts)) AS eout"),
            F.expr("int(count(starts)) AS cnt"),
        )
        .selectExpr("*", kind_sql)
    )


def compute_component_sizes(edges: DataFrame) -> DataFrame:
    """Return ``id, island, n_vertices, n_edges``: each endpoint vertex with its connected component and its size."""
    endpoints = explode_edge_endpoints(with_islands(as_graph(edges, "0")), "island")
    vertices = materialize(
        endpoints.groupBy("id", "island").agg(F.expr("count_if(starts) AS n_starting"))
    )
    with_sizes = with_group_aggregates(
        vertices, "island", "id", "count(*) AS n_vertices", "sum(n_starting) AS n_edges"
    )
    return with_sizes.select("id", "island", "n_vertices", "n_edges")


def merge_chains(edges: DataFrame) -> DataFrame:
    """Merge edges connected through degree-2 vertices into one row per chain.

    A chain is identified by its smallest edge key. ``end_a <= end_b`` are its endpoints, both null for a ring.
    """
    graph = materialize(
        as_graph(
            edges, geodesic_length(), keep=[f"struct({', '.join(EDGE_KEY)}) AS name"]
        )
    )
    endpoints = explode_edge_endpoints(graph, "edge", "place", "cost", "name")
    degree_two_vertices = materialize(
        endpoints.groupBy("id")
        .agg(
            *map(
                F.expr,
                (
                    "count(*) AS n_ends",
                    "min(edge) AS source",
                    "max(edge) AS target",
                    "min(place) AS place",
                ),
            )
        )
        .filter("n_ends = 2")
    )
    return (
        endpoints.join(
            connected_components(degree_two_vertices).toDF("edge", "chain"),
            "edge",
            "left",
        )
        .join(degree_two_vertices.select("id", "n_ends"), "id", "left")
        .groupBy(F.expr("coalesce(chain, edge)"))
        .agg(
            F.expr("min(name) AS name"),
            F.expr("min(id) FILTER (WHERE n_ends IS NULL) AS end_a"),
            F.expr("max(id) FILTER (WHERE n_ends IS NULL) AS end_b"),
            F.expr("count_if(starts) AS n_edges"),
            F.expr("sum(cost) FILTER (WHERE starts) AS length_m"),
        )
        .select("name.*", "end_a", "end_b", "n_edges", "length_m")
    )
