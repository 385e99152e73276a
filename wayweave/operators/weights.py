"""Convert network edges to weighted graph representations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayweave.functions.geometry import z_order


def as_graph(
    edges: DataFrame,
    cost: Column | str,
    reverse_cost: str = "NULL",
    keep: Sequence[str] = (),
    edge: str = "monotonically_increasing_id()",
) -> DataFrame:
    """Project edges with ``source``, ``target`` and ``geom`` to the graph schema, followed by the ``keep`` columns.

    ``reverse_cost`` is a SQL expression in which ``cost`` refers to the new cost, so ``"cost"`` makes the
    graph undirected. Generated ``edge`` ids become stable once the graph is partitioned into cells.
    """
    columns = {
        "cost": F.expr(cost) if isinstance(cost, str) else cost,
        "place": z_order("geom[0].lon", "geom[0].lat"),
    }
    return edges.withColumns(columns).selectExpr(
        f"{edge} AS edge",
        "source",
        "target",
        "double(cost) AS cost",
        f"double({reverse_cost}) AS reverse_cost",
        "place",
        *keep,
    )


def to_arcs(
    edges: DataFrame, cost: str, reverse_cost: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``keep`` and ``forward, src, dst, weight`` per traversable direction of edges with non-null endpoints."""
    arcs_expr = f"""inline(array(
        struct(true AS forward, source AS src, target AS dst, {cost} AS weight),
        struct(false AS forward, target AS src, source AS dst, {reverse_cost} AS weight)))"""
    return (
        edges.filter("source IS NOT NULL AND target IS NOT NULL")
        .selectExpr(*keep, arcs_expr)
        .filter("weight >= 0")
    )


def explode_edge_endpoints(edges: DataFrame, *keep: str) -> DataFrame:
    """Return one row per edge endpoint: ``keep``, the vertex ``id`` and whether the edge ``starts`` there."""
    return edges.selectExpr(
        *keep, "stack(2, source, true, target, false) AS (id, starts)"
    )
