"""Shortest-path searches from a DataFrame of root vertices.

The :mod:`~wayweave.operators.graph.frontier` module computes the final costs of the portals. One more pass then
labels every other vertex exactly once, so most of the result is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayweave.operators.graph.cells import CellGraph
from wayweave.operators.graph.frontier import fill_in, run_until_settled
from wayweave.operators.graph.lanes import Lanes
from wayweave.operators.graph.trails import LABEL
from wayweave.operators.graph.waves import Cell
from wayweave.scratch import materialize, release


def driving_distance(
    graph: CellGraph, roots: DataFrame, max_cost: float = math.inf
) -> DataFrame:
    """Return the shortest-path tree of each distinct ``root``, up to ``max_cost``.

    Columns are ``root, node, pred, edge, cost, depth, agg_cost``. Ties in cost are broken by the fewest edges.
    Every root has a row with itself as ``pred`` and an ``edge`` of -1, even if it has no incident edges.
    """
    return run_multi_source_search(
        graph, _roots_to_seeds(roots), max_cost, as_trees=True
    ).drop("search")


def find_reachable(
    graph: CellGraph,
    roots: DataFrame,
    max_cost: float = math.inf,
    target_nodes: DataFrame | None = None,
    band: float | None = None,
) -> DataFrame:
    """Return ``root, node, agg_cost`` as in :func:`driving_distance`, without the overhead of building trees.

    ``target_nodes`` is a DataFrame of distinct ``node`` values, used to filter the result inside the tasks.

    With ``band``, the tasks count vertices instead of listing them. Each ``root, agg_cost, n_vertices`` row is then a
    partial aggregate of vertices whose costs round up to the same multiple of ``band``, with their maximum cost.
    """
    reached = run_multi_source_search(
        graph, _roots_to_seeds(roots), max_cost, target_nodes, band=band
    )
    return reached.select("root", "node", "agg_cost") if band is None else reached


def find_nearest_root(
    graph: CellGraph, roots: DataFrame, head_start: str = "0"
) -> DataFrame:
    """Return ``node, root, agg_cost``, matching each reachable vertex to one of the nearest distinct roots.

    ``head_start`` is a SQL expression over ``roots`` that gives the initial cost of each root.
    """
    seeds = roots.selectExpr("0L AS search", "root", f"double({head_start}) AS cost")
    return run_multi_source_search(graph, seeds).select("node", "root", "agg_cost")


def run_multi_source_search(
    graph: CellGraph,
    seeds: DataFrame,
    max_cost: float = math.inf,
    target_nodes: DataFrame | None = None,
    as_trees: bool = False,
    band: float | None = None,
) -> DataFrame:
    """Run each ``search`` from all of its seeds, each given as a ``root`` and an initial ``cost``.

    Returns ``search`` and the columns of :func:`driving_distance`, one row per search and reached vertex. The last
    hop and the depth are only meaningful with ``as_trees``. For ``band`` and its columns see :func:`find_reachable`.
    """
    located_seeds = materialize(
        graph.at_home(seeds.selectExpr("search", "root", "root AS node", "cost"))
    )
    isolated = located_seeds.filter("cell IS NULL").selectExpr(
        "search",
        "root",
        "node",
        "node AS pred",
        "-1L AS edge",
        "0D AS cost",
        "0 AS depth",
        "cost AS agg_cost",
    )
    kernel = partial(fill_in, as_trees=as_trees)
    isolated_labels = isolated
    if target_nodes is not None:
        isolated_labels = isolated.join(target_nodes, "node", "left_semi").select(
            isolated.columns
        )
    if band is not None:
        kernel = partial(count_by_band, band=band)
        isolated_labels = isolated_labels.selectExpr(
            "root", "agg_cost", "1L AS n_vertices"
        )
    requests = located_seeds.withColumns(
        {"role": F.lit(LABEL), "bound": F.lit(float(max_cost))}
    )
    lanes = Lanes(
        graph,
        requests,
        None if target_nodes is None else graph.locate(target_nodes),
        everywhere=True,
    )
    with lanes.resident():
        portals = run_until_settled(lanes, as_trees=as_trees)
        labels = materialize(
            lanes.expand(portals, kernel, isolated_labels.schema.toNullable())
        )
    release(portals)
    return labels.unionByName(isolated_labels)


def count_by_band(cell: Cell, rows: pa.Table, band: float) -> Iterator[dict]:
    """Yield the count and maximum cost of the labels from :func:`fill_in`, grouped by root and cost band."""
    for batch in fill_in(cell, rows, as_trees=False):
        labels = pa.table(
            {
                "root": batch["root"],
                "band": np.ceil(batch["agg_cost"] / band),
                "cost": batch["agg_cost"],
            }
        )
        totals = labels.group_by(["root", "band"], use_threads=False).aggregate(
            [("cost", "max"), ("cost", "count")]
        )
        yield {
            "root": totals["root"],
            "agg_cost": totals["cost_max"],
            "n_vertices": totals["cost_count"],
        }


def _roots_to_seeds(roots: DataFrame) -> DataFrame:
    return roots.selectExpr("root AS search", "root", "0D AS cost")
