"""Propagate values from sources to sinks in a directed graph that is acyclic apart from self-loops."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wayweave.functions.ragged import spans
from wayweave.operators.graph.cells import CellGraph
from wayweave.operators.graph.tasks import LocalGraph, topological_layers
from wayweave.scratch import materialize, materialize_and_count, release

# Per-vertex lists of numbers, flattened into parallel arrays of vertex indices and values.
Bags = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class FlowSpec:
    """Defines how messages, each a short list of numbers, are passed along edges and aggregated.

    A vertex's value is the ``merge`` of the ``load`` of all its incoming edges and of the messages that other
    vertices ``send`` along them. ``send`` receives the values, results and out-degrees of those vertices.
    ``merge`` receives the numbers sorted by vertex and value, and must accept any grouping of its inputs.
    ``finish`` reduces the values of a given number of vertices to one number each. That number is returned
    as the vertex's result, unless ``reports_values`` is set, in which case the values are returned instead.
    """

    merge: Callable[[np.ndarray, np.ndarray], Bags]
    finish: Callable[[np.ndarray, np.ndarray, int], np.ndarray]
    send: Callable[[Bags, np.ndarray, np.ndarray], Bags]
    reports_values: bool = False


def sweep(graph: CellGraph, flow: FlowSpec) -> DataFrame:
    """Return ``node, result`` for every vertex of a graph whose edges have a ``load`` and are directed forward.

    Each cell resolves as many vertices as it can. Once its ``share`` of a portal's value is complete, that
    share is sent to the portal's other cells, which are processed again in the next iteration.
    """
    result_type = "array<double>" if flow.reports_values else "double"
    schema = StructType.fromDDL(
        f"cell int, node bigint, result {result_type}, share array<double>"
    )
    kernel = partial(_sweep_cell, flow)
    portals = materialize(_build_portal_plan(graph))
    active_graph = graph
    messages = portals.selectExpr("*", "CAST(NULL AS array<double>) AS share")
    outputs, shares = [], None
    while True:
        outputs.append(
            materialize(active_graph.per_cell(kernel, schema, extra=messages))
        )
        new_shares = outputs[-1].filter("share IS NOT NULL")
        new_shares = new_shares.selectExpr(
            "cell AS sender", "node", "share", "true AS is_new"
        )
        known_shares = new_shares.limit(0) if shares is None else shares
        new_shares = new_shares.join(known_shares, ["sender", "node"], "left_anti")
        shares, n_new = materialize_and_count(
            new_shares.unionByName(known_shares.withColumn("is_new", F.lit(False))),
            "is_new",
        )
        release(known_shares)
        if not n_new:
            release(portals, shares)
            return (
                reduce(DataFrame.union, outputs)
                .groupBy("node")
                .agg(F.expr("max(result) AS result"))
            )
        routed_shares = shares.join(portals, "node").filter("cell != sender")
        active_cells = routed_shares.filter("is_new").select("cell").distinct()
        active_graph = replace(graph, edges=graph.edges.join(active_cells, "cell"))
        messages = portals.unionByName(
            routed_shares.drop("sender", "is_new"), allowMissingColumns=True
        ).join(active_cells, "cell")


def _build_portal_plan(graph: CellGraph) -> DataFrame:
    """For each portal and cell, return the portal's total out-degree and how many other cells will send a share."""
    endpoints_expr = "stack(2, source, int(source != target), 0, target, 0, 1) AS (node, n_out, feeds)"
    return (
        graph.edges.selectExpr("cell", endpoints_expr)
        .join(graph.portals, ["node", "cell"], "left_semi")
        .groupBy("node", "cell")
        .agg(F.expr("sum(n_out) AS n_out"), F.expr("max(feeds) AS feeds"))
        .selectExpr(
            "node",
            "cell",
            "sum(n_out) OVER (PARTITION BY node) AS n_out",
            "sum(feeds) OVER (PARTITION BY node) - feeds AS n_senders",
        )
    )


def _sweep_cell(flow: FlowSpec, rows: pa.Table) -> Iterator[dict]:
    """Evaluate vertices by topological level, each as late as possible to limit the number of buffered values."""
    edges = rows.filter(rows["source"].is_valid())
    messages = rows.filter(rows["source"].is_null())
    graph = LocalGraph(edges)
    source, target = (
        endpoint[graph.source != graph.target]
        for endpoint in (graph.source, graph.target)
    )
    levels = [*topological_layers(graph.size, target, source)][::-1]
    bounds = np.cumsum([0, *map(len, levels)])
    order = np.concatenate(levels)
    # From here on vertices are indexed by level, so each level is a contiguous range of any sorted array.
    new_index = np.argsort(order)
    is_portal = graph.portals()[order]
    source, target = np.divmod(
        np.sort(new_index[source] * graph.size + new_index[target]), graph.size
    )
    edge_offsets = np.searchsorted(source, np.arange(graph.size + 1))
    out_degree = np.diff(edge_offsets)

    recipient = new_index[graph.find(messages["node"].to_numpy())]
    out_degree[recipient] = messages["n_out"].to_numpy()
    n_missing = np.where(
        messages["share"].is_null().to_numpy(), messages["n_senders"].to_numpy(), -1
    )
    awaits_share = np.bincount(recipient, n_missing, graph.size) > 0
    awaits_edge = np.zeros(graph.size, dtype=bool)

    def merge_bags(*bags: Bags) -> Bags:
        # Complex numbers act as a (vertex, value) sort key, and a stable sort merges runs that are already sorted.
        pairs = np.sort(
            np.concatenate([vertex + 1j * value for vertex, value in bags]),
            kind="stable",
        )
        return flow.merge(pairs.real.astype(np.int64), pairs.imag)

    result = np.zeros(graph.size)
    shares = []
    values = []
    pending_targets = np.zeros(0, dtype=np.int64)
    pending_values = np.zeros(0)
    loads = _iter_by_level(new_index[graph.target], edges["load"], bounds)
    for low, high, load, received in zip(
        bounds, bounds[1:], loads, _iter_by_level(recipient, messages["share"], bounds)
    ):
        is_in_level = pending_targets < high
        vertex, value = np.append(load[0], pending_targets[is_in_level]), np.append(
            load[1], pending_values[is_in_level]
        )
        shares.append((vertex[is_portal[vertex]], value[is_portal[vertex]]))
        vertex, value = merge_bags((vertex, value), received)
        values += [(vertex, value)] * flow.reports_values
        result[low:high] = flow.finish(vertex - low, value, high - low)
        vertex, value = flow.send(
            (vertex - low, value), result[low:high], np.maximum(out_degree[low:high], 1)
        )

        outgoing = slice(edge_offsets[low], edge_offsets[high])
        awaits_edge[
            target[outgoing][
                awaits_share[source[outgoing]] | awaits_edge[source[outgoing]]
            ]
        ] = True
        start, stop = (
            np.searchsorted(vertex, source[outgoing] - low, side)
            for side in ("left", "right")
        )
        edge_index, value_index = spans(start, stop - start)
        pending_targets = np.append(
            pending_targets[~is_in_level], target[outgoing][edge_index]
        )
        pending_values = np.append(pending_values[~is_in_level], value[value_index])

    def collect_by_vertex(bags: list[Bags], is_valid: np.ndarray) -> pa.ListArray:
        vertex, value = merge_bags(*bags)
        offsets = pa.array(
            np.searchsorted(vertex, np.arange(graph.size + 1)), pa.int32()
        )
        return pa.ListArray.from_arrays(
            offsets, np.ascontiguousarray(value), mask=pa.array(~is_valid)
        )

    has_share = (
        is_portal
        & ~awaits_edge
        & (np.bincount(new_index[graph.target], minlength=graph.size) > 0)
    )
    is_resolved = ~(awaits_share | awaits_edge)
    yield {
        "cell": pa.repeat(edges["cell"][0], graph.size),
        "node": graph.ids[order],
        "result": (
            collect_by_vertex(values, is_resolved)
            if flow.reports_values
            else pa.array(result, mask=~is_resolved)
        ),
        "share": collect_by_vertex(shares, has_share),
    }


def _iter_by_level(
    vertices: np.ndarray, lists: pa.ChunkedArray, bounds: np.ndarray
) -> Iterator[Bags]:
    """Flatten the lists, pair each value with its row's vertex, and yield one level at a time."""
    vertex = vertices[pc.list_parent_indices(lists).to_numpy()]
    order = np.argsort(vertex, kind="stable")
    vertex, value = vertex[order], pc.list_flatten(lists).to_numpy()[order]
    offsets = np.searchsorted(vertex, bounds)
    return (
        (vertex[start:stop], value[start:stop])
        for start, stop in zip(offsets, offsets[1:])
    )
