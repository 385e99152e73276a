"""Minimum spanning forests and Euler tour algorithms: depth-first ordering, subtree intervals and bridges."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wayweave.operators.graph.cells import CellGraph, partition_graph
from wayweave.operators.graph.components import connected_components
from wayweave.operators.graph.forests import sum_to_root
from wayweave.operators.graph.tasks import (
    LocalGraph,
    climb,
    table_to_columns,
    label_components,
    extend_schema,
)
from wayweave.operators.numbering import with_running_totals
from wayweave.operators.skew import salted_join, with_group_aggregates
from wayweave.scratch import materialize
from wayweave.session import CELL_EDGES

_TOUR_SCHEMA = (
    "root bigint, edge bigint, tail bigint, head bigint, cost double, "
    "cell int, opening bigint, position bigint, is_closing boolean"
)


def minimum_spanning_forest(graph: CellGraph) -> DataFrame:
    """Return the edges of a minimum spanning tree by ``cost`` for each connected component, ignoring direction.

    Each cell resolves all edges locally except those between its portals (boundary vertices). A Boruvka step then
    selects each vertex's cheapest unresolved edge, which at least halves the vertex count for the next recursion.
    """
    candidates = graph.per_cell(
        _compute_cell_spanning_forest,
        extend_schema(graph.edges, "from_portal bigint, to_portal bigint"),
    )
    if not graph.is_cut:
        return candidates.drop("from_portal", "to_portal")
    candidates = materialize(candidates)
    pending = candidates.filter("from_portal IS NOT NULL").selectExpr(
        "edge", "from_portal AS source", "to_portal AS target", "cost", "place"
    )
    cheapest = materialize(
        pending.selectExpr("explode(array(source, target)) AS node", "cost", "edge")
        .groupBy("node")
        .agg(F.expr("min(struct(cost, edge)).edge AS edge"))
        .select("edge")
    )
    components = materialize(
        connected_components(pending.join(cheapest, "edge", "left_semi"))
    )
    for end in ("source", "target"):
        pending = (
            pending.join(components.toDF(end, "island"), end)
            .drop(end)
            .withColumnRenamed("island", end)
        )
    selected = (
        minimum_spanning_forest(partition_graph(pending.filter("source != target")))
        .select("edge")
        .union(cheapest)
    )
    forest = candidates.filter("from_portal IS NULL").unionByName(
        candidates.join(selected, "edge", "left_semi")
    )
    return materialize(forest.drop("from_portal", "to_portal"))


def spanning_trees(graph: CellGraph, roots: DataFrame) -> DataFrame:
    """Return the minimum spanning tree of each component with a ``root``, in depth-first order from its lowest root.

    Columns are ``node, root, tree_cost, seq, depth, pred, cost, agg_cost, edge``. A root has itself
    as ``pred`` and an ``edge`` of -1.
    """
    graph = graph.with_islands()
    lowest_roots = (
        graph.islands.join(roots, F.expr("node = root"))
        .groupBy("island")
        .agg(F.expr("min(root) AS root"))
    )
    rooted_graph = replace(
        graph, edges=salted_join(graph.edges, lowest_roots, "island", spread_by="edge")
    )
    tour = _build_euler_tour(graph.with_edges(minimum_spanning_forest(rooted_graph)))
    # Costs are added on descent and subtracted on ascent; use decimals so they cancel exactly.
    exact_cost = "CAST(cost AS decimal(34, 20))"
    totals = {
        "seq": "int(is_down)",
        "depth": "IF(is_down, 1, -1)",
        "total": f"IF(is_down, {exact_cost}, -{exact_cost})",
    }
    descendants = (
        _running_totals_along_tour(tour, totals)
        .filter("is_down")
        .selectExpr(
            "head",
            "root",
            "seq + 1",
            "int(depth)",
            "tail",
            "cost",
            "double(total)",
            "edge",
        )
    )
    traversal_columns = ("seq", "depth", "pred", "cost", "agg_cost", "edge")
    vertices = descendants.union(
        lowest_roots.selectExpr("root", "root", "1L", "0", "root", "0D", "0D", "-1L")
    )
    vertices = materialize(vertices.toDF("node", "root", *traversal_columns))
    return with_group_aggregates(
        vertices, "root", "node", "sum(cost) AS tree_cost"
    ).select("node", "root", "tree_cost", *traversal_columns)


def compute_preorder_intervals(forest: CellGraph) -> DataFrame:
    """Return ``node, first, last`` for every non-root vertex. Each edge must carry the ``root`` of its tree.

    Vertices are numbered in preorder, starting at 1. ``first`` is a vertex's own number,
    and ``last`` is the highest number in its subtree.
    """
    return (
        _running_totals_along_tour(_build_euler_tour(forest), {"n_met": "int(is_down)"})
        .groupBy("edge")
        .agg(
            F.expr("min_by(head, position) AS node"),
            F.expr("min(n_met) AS first"),
            F.expr("max(n_met) AS last"),
        )
        .drop("edge")
    )


def find_bridges(graph: CellGraph) -> DataFrame:
    """Return the edges whose removal disconnects their component, with the vertex count on either side.

    Adds ``source_side`` and ``target_side``. In an Euler tour of a spanning tree, each subtree occupies
    a contiguous interval of positions. Each non-tree edge contributes, at both endpoints, the difference of
    their positions and the difference of their squared positions. Both sums over an interval are zero only if
    no such edge leaves it, since the parabola through the interval's bounds is positive exactly outside it.
    """
    graph = graph.with_islands()
    tour = _build_euler_tour(
        graph.with_edges(
            minimum_spanning_forest(graph).withColumn("root", F.col("island"))
        )
    )
    totals = {f"{name}_sum": f"coalesce({name}, 0)" for name in ("linear", "quadratic")}
    bridge_condition = " AND ".join(
        f"min({total} - {term}) = max({total} - {term})"
        for total, term in totals.items()
    )
    subtrees = materialize(
        _running_totals_along_tour(
            tour.join(
                _non_tree_edge_contributions(graph.edges, tour),
                ["root", "position"],
                "left",
            ),
            totals,
        )
        .groupBy("root", "edge")
        .agg(
            F.expr("min_by(head, position) AS child"),
            F.expr("(max(position) - min(position) + 1) div 2 AS n_below"),
            F.expr(f"{bridge_condition} AS is_bridge"),
        )
    )
    subtrees = with_group_aggregates(
        subtrees, "root", "edge", "count(*) + 1 AS n_all"
    ).filter("is_bridge")
    side_counts = (
        f"IF({end} = child, n_below, n_all - n_below) AS {end}_side"
        for end in ("source", "target")
    )
    return graph.edges.join(subtrees, "edge").selectExpr(
        *graph.edges.columns, *side_counts
    )


def _non_tree_edge_contributions(edges: DataFrame, tour: DataFrame) -> DataFrame:
    """Sum the contributions of non-tree edges per tour position, returning ``root, position, linear, quadratic``."""
    descents = tour.filter("is_down")
    non_tree = edges.join(descents, "edge", "left_anti").selectExpr(
        "island AS root", "source", "target"
    )
    for end in ("source", "target"):
        non_tree = non_tree.join(
            descents.selectExpr(f"head AS {end}", f"position AS {end}_position"),
            end,
            "left",
        )
    # No downward step enters the root, so give it a position before every interval.
    a, b = (
        f"CAST(coalesce({end}_position, -1) AS decimal(13))"
        for end in ("source", "target")
    )
    return (
        non_tree.selectExpr("root", f"stack(2, {a}, {b}, {b}, {a}) AS (near, far)")
        .groupBy("root", F.expr("bigint(near) AS position"))
        .agg(
            F.expr("sum(far - near) AS linear"),
            F.expr("sum(far * far - near * near) AS quadratic"),
        )
    )


def _build_euler_tour(forest: CellGraph) -> DataFrame:
    """Build an Euler tour of each tree from its ``root``, traversing every edge once down and once up.

    Columns are ``root, position, edge, tail, head, cost, is_down``. Each cell computes its own tour
    segments from portal to portal; at a portal, the tour continues in the next cell that shares it.
    """
    steps = forest.per_cell(_number_cell_tour_steps, StructType.fromDDL(_TOUR_SCHEMA))
    if forest.is_cut:
        steps = materialize(steps)
        window = "OVER (PARTITION BY head ORDER BY cell)"
        segments = (
            steps.filter("is_closing")
            .selectExpr(
                "*",
                f"lead(cell) {window} AS next_cell",
                f"first(cell) {window} AS first_cell",
            )
            .selectExpr("*", "head = root AND next_cell IS NULL AS ends_tour")
            .selectExpr(
                "struct(coalesce(next_cell, first_cell) AS cell, head AS opening) AS node",
                "IF(ends_tour, NULL, struct(cell, opening)) AS parent",
                "IF(ends_tour, 0, position + 1) AS weight",
            )
        )
        steps = steps.join(
            sum_to_root(segments).selectExpr("node.*", "weight"), ["cell", "opening"]
        )
        steps = steps.withColumn("position", F.expr("weight + position"))
    is_down = "position = min(position) OVER (PARTITION BY edge) AS is_down"
    return materialize(
        steps.selectExpr("root", "position", "edge", "tail", "head", "cost", is_down)
    )


def _running_totals_along_tour(tour: DataFrame, totals: dict[str, str]) -> DataFrame:
    block_expr = f"position div {CELL_EDGES.read(tour.sparkSession)}"
    return with_running_totals(
        tour, totals, block_expr, order=["position"], within=["root"]
    )


def _compute_cell_spanning_forest(edges: pa.Table) -> Iterator[dict]:
    """Compute one cell's minimum spanning forest, leaving edges between components with portals unresolved.

    An unresolved edge is returned with the portals that its endpoints connect to through resolved edges.
    An edge is resolved if it would stay in the forest with all portals contracted into one vertex.
    """
    edges = edges.sort_by([("cost", "ascending"), ("edge", "ascending")])
    graph = LocalGraph(edges)
    forest_rows = np.flatnonzero(
        _boruvka_forest_mask(graph.size, graph.source, graph.target)
    )
    ends = np.stack([graph.source[forest_rows], graph.target[forest_rows]])
    portals = np.flatnonzero(graph.portals())
    is_resolved = _boruvka_forest_mask(
        graph.size + 1, *np.where(graph.portals()[ends], graph.size, ends)
    )
    component = label_components(graph.size, *ends[:, is_resolved])
    portal_by_component = np.zeros(graph.size, dtype=np.int64)
    portal_by_component[component[portals]] = graph.ids[portals]
    from_portal, to_portal = (
        pa.array(ids, mask=is_resolved) for ids in portal_by_component[component[ends]]
    )
    yield table_to_columns(edges.take(forest_rows)) | {
        "from_portal": from_portal,
        "to_portal": to_portal,
    }


def _boruvka_forest_mask(
    n_vertices: int, source: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Return a mask of minimum spanning forest edges (Boruvka's algorithm). Edges must be sorted cheapest first."""
    in_forest = np.zeros(len(source), dtype=bool)
    edge_index = np.arange(len(source))
    while (is_crossing := source != target).any():
        edge_index = edge_index[is_crossing]
        source = source[is_crossing]
        target = target[is_crossing]
        cheapest = np.full(n_vertices, len(edge_index))
        for end in (source, target):
            np.minimum.at(cheapest, end, np.arange(len(edge_index)))
        cheapest = cheapest[cheapest < len(edge_index)]
        in_forest[edge_index[cheapest]] = True
        component = label_components(n_vertices, source[cheapest], target[cheapest])
        source = component[source]
        target = component[target]
    return in_forest


def _number_cell_tour_steps(edges: pa.Table) -> Iterator[dict]:
    """Number the steps of each tour segment. The tour leaves a vertex by the next edge after the incoming one."""
    edges = edges.sort_by("edge")
    graph = LocalGraph(edges)
    tail = np.concatenate([graph.source, graph.target])
    head = np.concatenate([graph.target, graph.source])
    step = np.arange(len(tail))
    reverse_step = np.roll(step, edges.num_rows)
    by_tail = np.argsort(tail, kind="stable")
    degree = np.bincount(tail)
    arc_offsets = np.cumsum(degree) - degree
    next_rank = (np.argsort(by_tail)[reverse_step] - arc_offsets[head] + 1) % degree[
        head
    ]

    is_boundary = graph.portals() | np.isin(graph.ids, edges["root"].to_numpy())
    is_closing = (next_rank == 0) & is_boundary[head]
    predecessor = step.copy()
    predecessor[by_tail[arc_offsets[head] + next_rank][~is_closing]] = step[~is_closing]
    segment_start, position = climb(predecessor)
    yield table_to_columns(edges.take(step % edges.num_rows)) | {
        "tail": graph.ids[tail],
        "head": graph.ids[head],
        "opening": graph.ids[tail[segment_start]],
        "position": position,
        "is_closing": is_closing,
    }
