"""Watersheds and river size metrics for waterway graphs whose edges point downstream."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayweave.operators.graph.cells import CellGraph
from wayweave.operators.graph.search import driving_distance, find_reachable
from wayweave.operators.graph.strong import get_vertex_zones, with_zones
from wayweave.operators.graph.sweep import Bags, FlowSpec, sweep
from wayweave.operators.skew import salted_join
from wayweave.scratch import materialize

# Maximum path cost when tracing a watershed, in planar degrees.
WATERSHED_MAX_COST = 99_999_999.0

# Hashes kept per vertex when estimating upstream vertex counts; the standard error is 1.6%.
_SKETCH_SIZE = 4096


def compute_watershed(
    graph: CellGraph, outlets: DataFrame, max_cost: float = WATERSHED_MAX_COST
) -> DataFrame:
    """Return ``root, edge, agg_cost``: the first edge of each upstream vertex's shortest path to an outlet."""
    trees = driving_distance(graph.backwards(), outlets, max_cost)
    return trees.filter("node != root").select("root", "edge", "agg_cost")


def compute_catchment(graph: CellGraph, outlets: DataFrame) -> DataFrame:
    """Return every edge that drains to an outlet (``root``), including all channels of a braided river."""
    return (
        find_reachable(graph.backwards(), outlets)
        .selectExpr("root", "node AS target")
        .join(graph.edges, "target")
    )


def find_springs_and_mouths(edges: DataFrame, *keep: str) -> DataFrame:
    """Return ``id, is_spring, is_mouth`` and ``keep`` per vertex. Self-loops count as neither inflow nor outflow."""
    endpoints_expr = "stack(2, source, source != target, false, target, false, source != target) AS (id, drains, feeds)"
    return (
        edges.selectExpr(*keep, endpoints_expr)
        .groupBy("id", *keep)
        .agg(
            F.expr("NOT bool_or(feeds) AS is_spring"),
            F.expr("NOT bool_or(drains) AS is_mouth"),
        )
    )


def strahler_order(graph: CellGraph) -> DataFrame:
    """Return ``id, pool_id, strahler``. The order increases where two tributaries of the highest order meet."""
    zoned_edges = materialize(with_zones(graph))
    component_edges = zoned_edges.groupBy("source_zone", "target_zone").agg(
        F.expr("min(cell) AS cell")
    )
    flow = FlowSpec(
        merge=_top_two_orders,
        finish=_downstream_stream_order,
        send=lambda _, orders, __: (np.arange(len(orders)), orders),
    )
    vertex_orders = _sweep_strong_components(
        graph, zoned_edges, component_edges, "CAST(array() AS array<double>)", flow
    )
    return vertex_orders.selectExpr("id", "pool_id", "int(result) AS strahler")


def accumulated_cost(graph: CellGraph) -> DataFrame:
    """Return ``id, pool_id, upstream_cost``: the total cost of upstream edges, split equally at forks."""
    zoned_edges = materialize(with_zones(graph))
    flow = FlowSpec(
        merge=_sums,
        finish=np.bincount,
        send=lambda _, sums, out_degree: (np.arange(len(sums)), sums / out_degree),
    )
    return _sweep_strong_components(
        graph, zoned_edges, zoned_edges, "array(cost)", flow
    ).withColumnRenamed("result", "upstream_cost")


def estimate_upstream_size(graph: CellGraph) -> DataFrame:
    """Return ``id, n_upstream``: the approximate number of vertices draining to each vertex, including itself.

    Each vertex propagates the smallest hashes of its upstream vertices (a k-minimum-values sketch,
    Bar-Yossef et al. 2002), so a vertex connected by multiple paths is counted once. Counts below
    the sketch size are exact.
    """
    zoned_edges = materialize(with_zones(graph))
    hashes = "array(xxhash64(source) / pow(2, 64) + 0.5, xxhash64(target) / pow(2, 64) + 0.5)"
    flow = FlowSpec(
        merge=_k_minimum_hashes,
        finish=_estimate_distinct_counts,
        send=lambda sketches, *_: sketches,
    )
    return _sweep_strong_components(
        graph, zoned_edges, zoned_edges, hashes, flow
    ).selectExpr("id", "bigint(rint(result)) AS n_upstream")


def _sweep_strong_components(
    graph: CellGraph,
    zoned_edges: DataFrame,
    component_edges: DataFrame,
    load_expr: str,
    flow: FlowSpec,
) -> DataFrame:
    """Sweep over the strongly connected components (``pool_id``) and join the results back to their vertices."""
    component_edges = component_edges.selectExpr(
        "cell", "source_zone AS source", "target_zone AS target", f"{load_expr} AS load"
    )
    results = sweep(graph.with_edges(component_edges), flow).toDF("pool_id", "result")
    vertices = get_vertex_zones(zoned_edges).toDF("id", "pool_id")
    return salted_join(vertices, results, "pool_id", spread_by="id").select(
        "id", "pool_id", "result"
    )


def _top_two_orders(vertex: np.ndarray, order: np.ndarray) -> Bags:
    is_top_two = vertex != np.append(vertex, [-1, -1])[2:]
    return vertex[is_top_two], order[is_top_two]


def _downstream_stream_order(
    vertex: np.ndarray, order: np.ndarray, n_vertices: int
) -> np.ndarray:
    downstream_order = np.ones(n_vertices)
    is_repeated_order = (np.diff(vertex, prepend=-1) == 0) & (
        np.diff(order, prepend=0) == 0
    )
    np.maximum.at(downstream_order, vertex, order + is_repeated_order)
    return downstream_order


def _sums(vertex: np.ndarray, cost: np.ndarray) -> Bags:
    group_starts = np.flatnonzero(np.diff(vertex, prepend=-1))
    return vertex[group_starts], np.add.reduceat(cost, group_starts)


def _k_minimum_hashes(vertex: np.ndarray, hashes: np.ndarray) -> Bags:
    is_distinct = (np.diff(vertex, prepend=-1) != 0) | (
        np.diff(hashes, prepend=-1) != 0
    )
    vertex = vertex[is_distinct]
    hashes = hashes[is_distinct]
    is_bottom_k = vertex != np.append(np.full(_SKETCH_SIZE, -1), vertex)[: len(vertex)]
    return vertex[is_bottom_k], hashes[is_bottom_k]


def _estimate_distinct_counts(
    vertex: np.ndarray, hashes: np.ndarray, n_vertices: int
) -> np.ndarray:
    offsets = np.searchsorted(vertex, np.arange(n_vertices + 1))
    counts = np.maximum(np.diff(offsets), 1.0)
    counts[counts == _SKETCH_SIZE] = (_SKETCH_SIZE - 1) / hashes[
        offsets[1:][counts == _SKETCH_SIZE] - 1
    ]
    return counts
