"""Replace the edges of a cell with far fewer *shortcuts* that preserve shortest-path costs between its portals.

Non-portal vertices are contracted in rounds, as in contraction hierarchies (Geisberger et al. 2008), but
only while that adds no more arcs than it removes. An all-pairs table of portals could be larger than the
cell itself; the shortcut graph never is.

Contraction alone leaves the street grid of every town, on every level, and a long route would search them all. Arcs
that are not on a shortest path between two portals are therefore pruned too, leaving only a town's through roads.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wayweave.functions.ragged import spans
from wayweave.operators.graph.cells import GRAPH_COLUMNS, CellGraph
from wayweave.operators.graph.tasks import Arcs, LocalGraph
from wayweave.operators.graph.trails import SHORTCUT_BITS
from wayweave.operators.graph.waves import Cell, SearchBatch

# Tails, heads and costs, sorted by (tail, head) and without parallel arcs.
_Arcs = tuple[np.ndarray, np.ndarray, np.ndarray]

# A vertex with more two-hop paths through it (in-degree * out-degree) is never worth contracting.
_MAX_PASSAGES = 144
# Contraction stops once a round removes no more than this fraction of the arcs.
_MIN_PROGRESS = 0.01
# Skip pruning for components where portals * vertices exceeds this. The result is still exact and faster to build.
_MAX_THROUGH_LABELS = 250_000_000
# Number of arcs and two-hop paths compared per block.
_BLOCK_ARCS = 100_000


def shortcuts(graph: CellGraph, only: DataFrame | None = None) -> DataFrame:
    """Return the shortcut edges of every ``cell``, or of those in ``only``. A portal with none gets a closed loop."""
    return graph.per_cell(
        shorten_cell,
        graph.edges.select(*GRAPH_COLUMNS, "cell").schema.toNullable(),
        only=only,
    )


def shorten_cell(edges: pa.Table) -> Iterator[dict]:
    graph = LocalGraph(edges)
    tail, head, cost = _contract(graph)
    isolated_portals = np.setdiff1d(
        np.flatnonzero(graph.portals()), np.append(tail, head)
    )
    edge_keys = np.minimum(tail, head) * graph.size + np.maximum(tail, head)
    edge_keys, arc_to_edge = np.unique(
        np.append(edge_keys, isolated_portals * (graph.size + 1)), return_inverse=True
    )
    costs = np.full((2, len(edge_keys)), -1.0)
    costs[(tail > head).astype(int), arc_to_edge[: len(tail)]] = cost

    source, target = np.divmod(edge_keys, graph.size)
    incident_edge = np.empty(graph.size, dtype=np.int64)
    edge_order = np.argsort(edges["edge"].to_numpy(), kind="stable")
    incident_edge[graph.target[edge_order]] = incident_edge[
        graph.source[edge_order]
    ] = edge_order
    yield {
        "edge": (edges["cell"][0].as_py() << SHORTCUT_BITS) + np.arange(len(edge_keys)),
        "source": graph.ids[source],
        "target": graph.ids[target],
        "cost": costs[0],
        "reverse_cost": costs[1],
        **{
            name: graph.edges[name].take(incident_edge[source])
            for name in ("place", "cell")
        },
    }


def _contract(graph: LocalGraph) -> _Arcs:
    is_portal = graph.portals()
    tiebreaker = np.random.default_rng(0).random(graph.size)
    return _contract_vertices(
        _find_portal_path_arcs(
            _contract_vertices(
                _filter_relevant_arcs(graph, is_portal), is_portal, tiebreaker
            ),
            is_portal,
        ),
        is_portal,
        tiebreaker,
    )


def _filter_relevant_arcs(graph: LocalGraph, is_portal: np.ndarray) -> _Arcs:
    """Return the arcs of components that contain a portal, dropping self-loops and costlier parallel arcs."""
    arcs = Arcs(graph)
    has_portal = np.bincount(graph.part_start, is_portal)[graph.part_start] > 0
    tail = arcs.tail
    head = arcs.head
    cost = arcs.cost
    relevant = []
    del arcs
    for block in _blocks(np.bincount(tail, minlength=graph.size)):
        best = block[argmin_by_key(tail[block] * graph.size + head[block], cost[block])]
        relevant.append(best[has_portal[tail[best]] & (tail[best] != head[best])])
    relevant = np.concatenate(relevant)
    return (
        tail.astype(np.int32)[relevant],
        head.astype(np.int32)[relevant],
        cost[relevant],
    )


def _find_portal_path_arcs(arcs: _Arcs, is_portal: np.ndarray) -> _Arcs:
    """Return the arcs of one shortest path from each portal to every other portal it can reach."""
    tail, head, cost = arcs
    if not len(tail):
        return arcs
    cell = Cell.of_arcs(len(is_portal), tail, head, cost)
    is_portal = is_portal[cell.ids]
    n_labels = np.bincount(cell.part_start, is_portal) * np.bincount(cell.part_start)
    is_searched = n_labels[cell.part_start] <= _MAX_THROUGH_LABELS
    is_needed = ~is_searched[cell.tail]
    sources = cell.ids[is_portal & is_searched]
    if len(sources):
        limits = {
            "cost": np.zeros(len(sources)),
            "bound": np.full(len(sources), np.inf),
        }
        searches = SearchBatch(
            cell, pa.table({"search": sources, "node": sources, **limits})
        )
        for wave_labels in searches.spread(cell, np.arange(len(sources))):
            is_needed |= wave_labels.leads_to(is_portal)
    needed = np.sort(cell.edge[is_needed])
    return tail[needed], head[needed], cost[needed]


def _contract_vertices(arcs: _Arcs, is_portal: np.ndarray, lot: np.ndarray) -> _Arcs:
    while n_before := len(arcs[0]):
        arcs, n_removed = _contract_independent_set(arcs, is_portal, lot)
        if n_removed <= _MIN_PROGRESS * n_before:
            break
    return arcs


def _contract_independent_set(
    arcs: _Arcs, is_portal: np.ndarray, lot: np.ndarray
) -> tuple[_Arcs, int]:
    """Contract an independent set of vertices; return the resulting arcs and the number of arcs removed."""
    (tail, head, cost), size = arcs, len(lot)
    out_degree = np.bincount(tail, minlength=size)
    in_degree = np.bincount(head, minlength=size)
    is_low_degree = in_degree * out_degree <= _MAX_PASSAGES
    offsets = np.cumsum(out_degree) - out_degree
    n_next_arcs = out_degree * is_low_degree

    # A two-hop path needs a shortcut only if it beats the direct arc and all other two-hop paths.
    edge_difference = -in_degree - out_degree
    is_undominated = np.zeros(len(tail), dtype=bool)
    needed_paths = []
    n_paths = np.bincount(tail, n_next_arcs[head], size).astype(np.int64)
    for block in _blocks(out_degree, n_paths):
        in_arc, out_arc = spans(offsets[head[block]], n_next_arcs[head[block]])
        paths = np.array((block[in_arc], out_arc), dtype=np.int32)[
            :, tail[block[in_arc]] != head[out_arc]
        ]
        best = argmin_by_key(*_arc_keys_and_costs(arcs, size, block, paths))
        is_undominated[block[best[best < len(block)]]] = True
        needed_paths.append(paths[:, best[best >= len(block)] - len(block)])
        np.add.at(edge_difference, head[needed_paths[-1][0]], 1)
    priority = np.where(
        is_low_degree & ~is_portal & (edge_difference <= 0),
        edge_difference + lot,
        np.inf,
    )
    is_contracted = priority < np.inf
    is_contracted[np.where(priority[tail] < priority[head], head, tail)] = False

    is_retained = is_undominated & ~(is_contracted[tail] | is_contracted[head])
    result_blocks = []
    for block, paths in zip(_blocks(out_degree, n_paths), needed_paths):
        keys, costs = _arc_keys_and_costs(
            arcs,
            size,
            block[is_retained[block]],
            paths[:, is_contracted[head[paths[0]]]],
        )
        order = np.argsort(keys, kind="stable")
        result_blocks.append(
            (*np.array(np.divmod(keys[order], size), dtype=np.int32), costs[order])
        )
    return (
        tuple(map(np.concatenate, zip(*result_blocks))),
        len(tail) - is_retained.sum(),
    )


def _blocks(
    out_degree: np.ndarray, n_paths: np.ndarray | int = 0
) -> Iterator[np.ndarray]:
    """Split arc indices into blocks by tail vertex, given how many arcs and two-hop paths start at each vertex."""
    last_vertices = np.flatnonzero(
        np.diff(np.cumsum(out_degree + n_paths) // _BLOCK_ARCS, append=-1)
    )
    return starmap(np.arange, pairwise([0, *np.cumsum(out_degree)[last_vertices]]))


def _arc_keys_and_costs(
    arcs: _Arcs, size: int, direct_arcs: np.ndarray, paths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return packed (tail, head) keys and costs for the direct arcs, followed by those of the two-hop paths."""
    (tail, head, cost), (in_arc, out_arc) = arcs, paths
    keys = (
        tail[np.append(direct_arcs, in_arc)].astype(np.int64) * size
        + head[np.append(direct_arcs, out_arc)]
    )
    return keys, np.append(cost[direct_arcs], cost[in_arc] + cost[out_arc])


def argmin_by_key(keys: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Return the index of the first minimum-cost row for each key, in ascending key order."""
    order = np.argsort(keys, kind="stable")
    is_first = np.diff(keys[order], prepend=-1) > 0
    min_cost = np.minimum.reduceat(cost[order], np.flatnonzero(is_first))[
        np.cumsum(is_first) - 1
    ]
    order = order[cost[order] == min_cost]
    return order[np.diff(keys[order], prepend=-1) > 0]
