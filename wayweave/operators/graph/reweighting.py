"""Incrementally propagate edge cost changes up through the levels of an overlay.

A cell's shortcuts depend only on its own edges. On each level, only cells containing a changed edge are therefore
contracted again, and only those whose shortcuts change affect the level above. Closing a side street affects just
its own cell; closing a motorway updates one cell on each level.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayweave.operators.graph.cells import CellGraph
from wayweave.operators.graph.shortcuts import shortcuts
from wayweave.operators.graph.trails import SHORTCUT_BITS
from wayweave.scratch import materialize_and_aggregate

COST_COLUMNS = ("cost", "reverse_cost")


@dataclass(frozen=True)
class ShortcutUpdate:
    """The ``cells`` of one level whose shortcuts changed, their count ``n_cells``, and all their new ``links``.

    ``growth`` is the net change in the edge count of the level above. ``most_in_a_cell`` is an upper bound on the
    shortcut count of any recomputed cell.
    """

    cells: DataFrame
    links: DataFrame
    n_cells: int
    growth: int
    most_in_a_cell: int


def find_changed_edges(graph: CellGraph, changes: DataFrame) -> DataFrame:
    """Return the edges modified by ``changes`` (``edge, cost, reverse_cost``), with the old costs in ``before``.

    A null or negative cost closes that direction. Duplicate changes to an edge are resolved per direction: a
    closure takes precedence, otherwise the highest cost is used. Unknown and null edges are ignored.
    """
    worst_cost_aggs = (
        F.expr(
            f"IF(every(coalesce({column}, -1) >= 0), double(max({column})), NULL) AS {column}"
        )
        for column in COST_COLUMNS
    )
    # A direction that stays closed keeps its existing sentinel value (null or negative).
    cost_exprs = {
        column: F.expr(
            f"coalesce({column}, IF(before.{column} < 0, before.{column}, NULL))"
        )
        for column in COST_COLUMNS
    }
    return (
        graph.edges.withColumn("before", F.struct(*COST_COLUMNS))
        .drop(*COST_COLUMNS)
        .join(changes.groupBy("edge").agg(*worst_cost_aggs), "edge")
        .withColumns(cost_exprs)
        .filter(
            " OR ".join(
                f"{column} IS DISTINCT FROM before.{column}" for column in COST_COLUMNS
            )
        )
        .select(*graph.edges.columns, "before")
    )


def recompute_shortcuts(
    graph: CellGraph, stored_shortcuts: DataFrame, cells: DataFrame
) -> ShortcutUpdate:
    """Recompute the shortcuts of the distinct ``cells`` and diff them against ``stored_shortcuts``."""
    max_shortcuts_sql = f"coalesce(max(edge % {1 << SHORTCUT_BITS}) + 1, 0)"
    new_shortcuts, max_cell_shortcuts = materialize_and_aggregate(
        shortcuts(graph, only=cells), max_shortcuts_sql
    )
    changed_cells, (n_cells, edge_count_delta) = materialize_and_aggregate(
        new_shortcuts.withColumn("growth", F.lit(1))
        .unionByName(
            graph.within(stored_shortcuts, cells).withColumn("growth", F.lit(-1))
        )
        .groupBy(new_shortcuts.columns)
        .agg(F.expr("sum(growth) AS growth"))
        .filter("growth != 0")
        .groupBy("cell")
        .agg(F.expr("sum(growth) AS growth")),
        "array(count(*), coalesce(sum(growth), 0))",
    )
    return ShortcutUpdate(
        changed_cells.select("cell"),
        graph.within(new_shortcuts, changed_cells),
        n_cells,
        edge_count_delta,
        max_cell_shortcuts,
    )
