"""Lower bounds on the cost to a goal, from the costs to and from a few landmarks (Goldberg and Harrelson 2005).

A vertex has two *potentials* per landmark: the cost from the landmark and the negated cost to it. By the triangle
inequality, no arc increases a potential by more than its own cost. The largest increase from a vertex to its goal is
therefore a lower bound, which a search adds to each cost as an A* heuristic to avoid exploring away from the goal.
An infinite increase proves that the goal is unreachable.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayweave.functions.geometry import decode_z_order
from wayweave.operators.graph.cells import CellGraph
from wayweave.operators.graph.search import run_multi_source_search
from wayweave.operators.graph.trails import GOAL
from wayweave.operators.graph.waves import Cell
from wayweave.operators.skew import salted_join
from wayweave.scratch import materialize
from wayweave.session import run_concurrently


def choose_landmarks(graph: CellGraph, n_landmarks: int) -> DataFrame:
    """Return ``island, number, node``: each component's outermost vertex in each of ``n_landmarks`` directions.

    A bound is tight when a landmark lies beyond the goal or behind the origin, so landmarks belong on the periphery.
    Endpoints of two-way edges are preferred, since they are usable in both directions.
    """
    x, y = decode_z_order("place")
    angles = (2 * math.pi * i / n_landmarks for i in range(n_landmarks))
    sort_keys = (
        f"is_two_way, x * {math.cos(a)!r}D + y * {math.sin(a)!r}D, xxhash64(node, {a!r}D)"
        for a in angles
    )
    endpoint_exprs = (
        "explode(array(source, target)) AS node",
        "coalesce(cost >= 0 AND reverse_cost >= 0, false) AS is_two_way",
    )
    return (
        graph.with_islands()
        .edges.selectExpr("island", f"{x} AS x", f"{y} AS y", *endpoint_exprs)
        .groupBy("island")
        .agg(
            F.array(
                *(F.expr(f"max_by(node, struct({sort_key}))") for sort_key in sort_keys)
            ).alias("outermost")
        )
        .selectExpr("island", "posexplode(outermost) AS (number, node)")
    )


def compute_landmark_potentials(graph: CellGraph, n_landmarks: int) -> DataFrame:
    """Return one ``node, potentials, cell`` row per vertex and cell that contains it.

    Connected components are disjoint, so landmarks with the same number share one search in each direction.
    """
    graph = graph.with_edges(graph.edges)
    landmarks = choose_landmarks(graph, n_landmarks)
    seeds = materialize(
        landmarks.selectExpr("bigint(number) AS search", "node AS root", "0D AS cost")
    )
    forward_costs, backward_costs = run_concurrently(
        seeds.sparkSession,
        lambda: run_multi_source_search(graph, seeds),
        lambda: run_multi_source_search(graph.backwards(), seeds),
    )
    costs = forward_costs.select("node", "search", "agg_cost")
    costs = costs.union(
        backward_costs.selectExpr("node", f"search + {n_landmarks}", "agg_cost")
    )
    # Include every vertex, since one-way edges can leave a vertex with no path to or from any landmark.
    costs = costs.unionByName(graph.vertices.select("node"), allowMissingColumns=True)
    potentials = (
        F.expr(
            f"{'-' * (search >= n_landmarks)}coalesce(min(IF(search = {search}, agg_cost, NULL)), double('inf'))"
        )
        for search in range(2 * n_landmarks)
    )
    return graph.locate(
        costs.groupBy("node").agg(F.array(*potentials).alias("potentials"))
    )


def compute_goal_potentials(goals: DataFrame, landmarks: DataFrame) -> DataFrame:
    """Return ``search, aim``, where ``aim`` holds the potentials of the search's destination.

    The destination is reached from any of the search's goals (``cell, node``) at that goal's additional ``cost``.
    """
    return (
        salted_join(goals, landmarks, ["cell", "node"], spread_by="search")
        .groupBy("search")
        .agg(
            F.expr(
                "collect_list(transform(potentials, potential -> potential + cost)) AS offers"
            )
        )
        .selectExpr(
            "search",
            "reduce(offers, offers[0], (x, y) -> zip_with(x, y, (a, b) -> least(a, b))) AS aim",
        )
    )


def with_goal_potentials(cell: Cell, rows: pa.Table) -> pa.Table:
    """Add ``aim`` (see :func:`compute_goal_potentials`) to the rows of searches whose goals are all in this cell."""
    search_ids, search_idx = np.unique(rows["search"].to_numpy(), return_inverse=True)
    goals = np.flatnonzero(rows["role"].to_numpy() == GOAL)
    node = cell.find(rows["node"].take(goals))
    cost = rows["cost"].to_numpy()[goals]
    goal_potentials = np.full((cell.potentials.shape[1], len(search_ids)), np.inf)
    for min_potential, potential in zip(goal_potentials, cell.potentials.T):
        np.minimum.at(min_potential, search_idx[goals], potential[node] + cost)
    # Dictionary-encode the column so that a search's hundreds of labels share one copy of its goal potentials.
    dictionary = pa.FixedSizeListArray.from_arrays(
        goal_potentials.T.ravel(), len(goal_potentials)
    )
    return rows.append_column(
        "aim", pa.DictionaryArray.from_arrays(search_idx, dictionary)
    )
