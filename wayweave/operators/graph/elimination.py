"""Shortest-path costs within a cell for hundreds of searches at once, without priority queues.

Vertices are eliminated layer by layer, lowest degree first, and shortcut arcs replace the paths through them. With
these shortcuts, any two connected vertices have a shortest path that first goes only up the layers and then only
down. One upward and one downward sweep therefore give all costs (Delling et al. 2011, PHAST). The sweep order is the
same for every search, so it is vectorized across searches, in time and memory that do not depend on their labels.
"""

from __future__ import annotations

import math
from collections.abc import Generator, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np

from wayweave.functions.ragged import spans
from wayweave.operators.graph.shortcuts import argmin_by_key
from wayweave.operators.graph.walks import Walk, iter_path_batches
from wayweave.operators.graph.waves import Cell

# Below this many labels, wavefront searches finish sooner than the elimination can be built.
_LEAST_SPARED_LABELS = 1_000_000
# The remaining vertices (the core) move to a dense matrix once at least one in _CORE_SPARSITY of its entries is an
# arc and at most _CORE_VERTICES remain.
_CORE_SPARSITY, _CORE_VERTICES = 100, 2000
# Limits on the total arcs and on the active arcs before the core is reached. A cell that exceeds either falls back
# to wavefront search, which is also exact.
_MAX_ARCS, _MAX_OPEN_ARCS = 2_000_000, 500_000
# Maximum number of two-arc paths that one layer replaces with shortcuts.
_PASSAGES_PER_LAYER = 200_000
# Maximum searches per sweep, the label budget per sweep (12 bytes per label), and the arcs relaxed per block.
_SWEPT_SEARCHES = 128
_SWEPT_LABELS = 1_500_000
_BLOCK_ARCS = 512
# An arc counts as zero-cost below _FREE_SHARE of the path cost. It then gets a relative penalty of _FREE_HANDICAP,
# which is on the order of rounding error.
_FREE_SHARE, _FREE_HANDICAP = 1e-10, 1e-14

# Tails, heads and costs.
_Arcs = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Elimination:
    """The ``layer`` of each vertex in a cell, plus the original and shortcut arcs. Every arc connects two layers."""

    layer: np.ndarray
    tail: np.ndarray
    head: np.ndarray
    cost: np.ndarray

    def backwards(self) -> Elimination:
        return replace(self, tail=self.head, head=self.tail)

    def rising_from(self, marks: np.ndarray) -> np.ndarray:
        """Return the indices of the arcs on all upward paths from the vertices in the mask ``marks``."""
        arcs = np.flatnonzero(self.layer[self.tail] < self.layer[self.head])
        is_reached = marks.copy()
        arcs = arcs[np.argsort(self.layer[self.tail[arcs]], kind="stable")]
        for layer_arcs in np.split(
            arcs, np.flatnonzero(np.diff(self.layer[self.tail[arcs]])) + 1
        ):
            is_reached[self.head[layer_arcs[is_reached[self.tail[layer_arcs]]]]] = True
        return arcs[is_reached[self.tail[arcs]]]


class EliminationSweep:
    """A precomputed sweep over an elimination, from any vertex in the ``sources`` mask to all in the ``targets`` mask.

    It runs up to ``n_searches`` searches at a time. ``row`` maps each vertex flagged in ``is_used`` to its row in
    the result matrices.
    """

    def __init__(self, graph: Elimination, sources: np.ndarray, targets: np.ndarray):
        up_arcs = graph.rising_from(sources)
        down_arcs = graph.backwards().rising_from(targets)
        self.is_used = is_used = sources | targets
        is_used[graph.head[up_arcs]] = is_used[graph.tail[down_arcs]] = True
        self.row = np.cumsum(is_used, dtype=np.int32) - 1
        self.n_rows = is_used.sum()
        self.n_searches = min(_SWEPT_LABELS // (self.n_rows + 1) + 1, _SWEPT_SEARCHES)
        self._blocks = [
            *self._in_turn(graph, up_arcs, graph.layer),
            *self._in_turn(graph, down_arcs, -graph.layer),
        ]

    def run(
        self,
        search: np.ndarray,
        node: np.ndarray,
        cost: np.ndarray,
        traced: bool = True,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum cost and the index of its originating seed, as matrices indexed by row and search.

        ``search`` must be sorted and numbered consecutively from 0. If ``traced`` is false, every cost is attributed
        to the first seed of its search.
        """
        offsets = np.flatnonzero(np.diff(search, prepend=-1)).astype(np.int32)
        dist = np.full((self.n_rows, len(offsets)), np.inf)
        seed = np.broadcast_to(offsets, (self.n_rows, len(offsets)))
        np.minimum.at(dist, (self.row[node], search), cost)
        if track_seeds := traced and len(search) > len(offsets):
            best = np.flatnonzero(dist[self.row[node], search] == cost)
            seed = seed.copy()
            seed[self.row[node[best]], search[best]] = best
        for tails, heads, arc_cost in self._blocks:
            candidates = dist.take(tails, axis=0)
            current = dist.take(heads, axis=0)
            candidates += arc_cost
            min_cost = candidates.min(axis=0)
            if track_seeds:
                tail_seeds = seed.take(tails, axis=0)
                tail_seeds *= candidates == min_cost
                seed[heads] = np.where(
                    min_cost < current, tail_seeds.max(axis=0), seed.take(heads, axis=0)
                )
            dist[heads] = np.minimum(current, min_cost, out=min_cost)
        return dist, seed

    def _in_turn(
        self, graph: Elimination, arcs: np.ndarray, turn: np.ndarray
    ) -> Iterator[_Arcs]:
        """Yield blocks of heads with the same sweep rank (``turn``), with one column of incoming arcs per head.

        Short columns are padded with infinite-cost arcs.
        """
        arcs = arcs[np.argsort(graph.head[arcs], kind="stable")]
        in_degree = np.bincount(graph.head[arcs], minlength=len(turn))
        offsets = np.cumsum(in_degree) - in_degree
        heads = np.lexsort((in_degree, turn))
        if len(heads := heads[in_degree[heads] > 0]):
            is_boundary = (np.diff(turn[heads]) > 0) | (
                np.diff(np.cumsum(in_degree[heads]) // _BLOCK_ARCS) > 0
            )
            is_boundary |= np.diff(np.log2(in_degree[heads]) // 2) > 0
            for block in np.split(heads, np.flatnonzero(is_boundary) + 1):
                position = np.arange(in_degree[block[-1]])[:, None]
                is_arc = position < in_degree[block]
                block_arcs = arcs[offsets[block] + position * is_arc]
                cost = np.where(is_arc, graph.cost[block_arcs], np.inf)
                yield self.row[graph.tail[block_arcs]], self.row[block], cost[..., None]


def build_elimination_if_cheaper(cell: Cell, n_labels: float) -> Elimination | None:
    """Build the elimination of a cell.

    Return None if wavefront searches setting ``n_labels`` labels would be faster, or if the cell is too dense.
    """
    if n_labels < _LEAST_SPARED_LABELS or len(cell.tail) > _MAX_OPEN_ARCS:
        return None
    size, arcs_by_layer = len(cell.ids), []
    arcs, arc_budget = (
        _deduplicate_arcs(cell.tail, cell.head, cell.cost, size),
        _MAX_ARCS,
    )
    layer = np.full(size, -1, dtype=np.int32)
    tiebreaker = np.random.default_rng(0).permutation(size)
    while (is_active := layer < 0).sum() > min(
        math.isqrt(_CORE_SPARSITY * len(arcs[0])), _CORE_VERTICES
    ):
        tail, head, cost = arcs
        out_degree = np.bincount(tail, minlength=size)
        n_shortcuts = out_degree * np.bincount(head, minlength=size)
        is_selected = is_active & (n_shortcuts <= np.median(n_shortcuts[is_active]))
        priority = n_shortcuts * size + tiebreaker
        is_selected[np.where(priority[tail] < priority[head], head, tail)] = False
        is_selected &= np.cumsum(n_shortcuts * is_selected) <= _PASSAGES_PER_LAYER
        if not is_selected.any() or len(tail) > min(arc_budget, _MAX_OPEN_ARCS):
            return None
        in_arc, out_arc = spans(
            (np.cumsum(out_degree) - out_degree)[head], (out_degree * is_selected)[head]
        )
        shortcuts, is_retained = (
            tail[in_arc],
            head[out_arc],
            cost[in_arc] + cost[out_arc],
        ), ~(is_selected[tail] | is_selected[head])
        layer[is_selected], arc_budget = len(
            arcs_by_layer
        ), arc_budget - np.count_nonzero(~is_retained)
        arcs_by_layer.append([values[~is_retained] for values in arcs])
        arcs = _deduplicate_arcs(
            *(np.append(old[is_retained], new) for old, new in zip(arcs, shortcuts)),
            size,
        )
    if not (
        core := _eliminate_core(
            np.flatnonzero(is_active).astype(np.int32), arcs, arc_budget
        )
    ):
        return None
    layer[is_active] = len(arcs_by_layer) + core[0]
    return Elimination(layer, *map(np.concatenate, zip(*arcs_by_layer, *core[1])))


def trace_sweep_paths(
    cell: Cell, graph: Elimination, start: np.ndarray, end: np.ndarray, batch_size: int
) -> Generator[tuple[np.ndarray, ...], None, np.ndarray]:
    """Yield shortest paths in batches: the pair indices, each arc's path index, and the cell's arcs in travel order.

    Paths are reconstructed by backtracking along decreasing costs. That gives no direction on consecutive zero-cost
    arcs, so pairs that run into them are skipped and their indices become the generator's return value.
    """
    sources, source_index = np.unique(start, return_inverse=True)
    size = len(cell.ids)
    in_arcs = np.argsort(cell.head, kind="stable")
    in_offsets = np.searchsorted(cell.head[in_arcs], np.arange(size))
    in_degree = np.bincount(cell.head, minlength=size)
    sweep = EliminationSweep(
        graph,
        np.bincount(sources, minlength=size) > 0,
        np.isin(cell.part_start, cell.part_start[sources]),
    )
    is_unresolved = np.zeros(len(start), dtype=bool)

    def backtrack(dist: np.ndarray, pairs: np.ndarray) -> Walk:
        node = end[pairs]
        origin = start[pairs]
        n_zero_cost = np.zeros(len(pairs), dtype=int)
        path = np.arange(len(pairs))
        search = source_index[pairs] % sweep.n_searches
        while len(path := path[(node[path] != origin[path]) & (n_zero_cost[path] < 2)]):
            path_index, arc = spans(in_offsets[node[path]], in_degree[node[path]])
            arc = in_arcs[arc]
            candidate_cost = (
                dist[sweep.row[cell.tail[arc]], search[path[path_index]]]
                + cell.cost[arc]
            )
            is_zero_cost = cell.cost[arc] <= _FREE_SHARE * candidate_cost
            best = argmin_by_key(
                path_index, candidate_cost * (1 + _FREE_HANDICAP * is_zero_cost)
            )
            node[path], n_zero_cost[path] = (
                cell.tail[arc[best]],
                (n_zero_cost[path] + 1) * is_zero_cost[best],
            )
            yield path, arc[best]
        is_unresolved[pairs] = node != origin

    # Cap the batch size, since all paths may reach the same high-degree vertex in the same step.
    batch_size = min(batch_size, _PASSAGES_PER_LAYER // (in_degree.max() + 1) + 1)
    for offset in range(0, len(sources), sweep.n_searches):
        nodes = sources[offset : offset + sweep.n_searches]
        dist, _ = sweep.run(np.arange(len(nodes)), nodes, np.zeros(len(nodes)))
        pending = np.flatnonzero(
            (source_index >= offset) & (source_index < offset + len(nodes))
        )
        pending = pending[
            dist[sweep.row[end[pending]], source_index[pending] - offset] < np.inf
        ]
        pending = pending[
            cell.part_start[start[pending]] == cell.part_start[end[pending]]
        ]
        for pairs, path, arc in iter_path_batches(
            pending, partial(backtrack, dist), batch_size
        ):
            is_complete = ~is_unresolved[pairs]
            yield pairs[is_complete], (np.cumsum(is_complete) - 1)[
                path[is_complete[path]]
            ], arc[is_complete[path]]
    return np.flatnonzero(is_unresolved)


def _deduplicate_arcs(
    tail: np.ndarray, head: np.ndarray, cost: np.ndarray, size: int
) -> _Arcs:
    """Return the cheapest arc for each ``(tail, head)``, sorted by that key and excluding self-loops."""
    best = argmin_by_key(tail.astype(np.int64) * size + head, cost)
    best = best[tail[best] != head[best]]
    return tail[best].astype(np.int32), head[best].astype(np.int32), cost[best]


def _eliminate_core(
    nodes: np.ndarray, arcs: _Arcs, arc_budget: int
) -> tuple[np.ndarray, list[_Arcs]] | None:
    """Return the core vertices' zero-based layers and required arcs, or None if ``arc_budget`` is exceeded."""
    cost_matrix = np.full((len(nodes), len(nodes)), np.inf)
    fronts = []
    cost_matrix[np.searchsorted(nodes, arcs[0]), np.searchsorted(nodes, arcs[1])] = (
        arcs[2]
    )
    is_adjacent = cost_matrix < np.inf
    is_adjacent |= is_adjacent.T
    np.fill_diagonal(is_adjacent, True)
    degree = is_adjacent.sum(axis=1)
    layer = np.zeros(len(nodes), dtype=np.int32)
    while (degree <= len(nodes)).any():
        # Mass elimination: remove a vertex along with any neighbours that have no neighbours outside its front.
        front = np.flatnonzero(is_adjacent[degree.argmin()])
        if len(front) ** 2 > arc_budget:
            return None
        is_adjacent[front] |= is_adjacent[degree.argmin()]
        degree[front] = np.count_nonzero(is_adjacent[front], axis=1)
        front = front[np.argsort(degree[front], kind="stable")]
        is_selected = degree[front] == len(front)
        costs = cost_matrix[np.ix_(front, front)]
        eliminated = front[is_selected]
        remaining = front[~is_selected]
        for pivot in range(len(eliminated)):
            submatrix = costs[pivot + 1 :, pivot + 1 :]
            np.minimum(
                submatrix,
                costs[pivot + 1 :, pivot, None] + costs[pivot, pivot + 1 :],
                out=submatrix,
            )
        cost_matrix[np.ix_(front, front)] = costs
        fronts.append((front, len(eliminated)))
        arc_budget -= len(front) ** 2 - len(remaining) ** 2
        is_adjacent[np.ix_(remaining, eliminated)], degree[eliminated] = (
            False,
            len(nodes) + 1,
        )
        degree[remaining] -= len(eliminated)
        layer[eliminated] = layer[eliminated].max() + np.arange(len(eliminated))
        layer[remaining] = np.maximum(layer[remaining], layer[eliminated[-1]] + 1)
    return layer, [
        (nodes[tail], nodes[head], cost)
        for tail, head, cost in _prune_dominated_arcs(cost_matrix, fronts)
    ]


def _prune_dominated_arcs(
    cost_matrix: np.ndarray, fronts: list[tuple[np.ndarray, int]]
) -> Iterator[_Arcs]:
    """Yield the arcs that have no cheaper alternative through higher layers.

    ``cost_matrix`` is updated in place with shortest-path costs, from the top layer down.
    """
    np.fill_diagonal(cost_matrix, 0)
    for front, n_eliminated in reversed(fronts):
        direct = cost_matrix[np.ix_(front, front)]
        dist = direct.copy()
        for pivot in reversed(range(n_eliminated)):
            submatrix = dist[pivot + 1 :, pivot + 1 :]
            dist[pivot, pivot + 1 :] = (
                direct[pivot, pivot + 1 :, None] + submatrix
            ).min(axis=0, initial=np.inf)
            dist[pivot + 1 :, pivot] = (
                submatrix + direct[pivot + 1 :, pivot].copy()
            ).min(axis=1, initial=np.inf)
        cost_matrix[np.ix_(front, front)] = dist
        is_needed = (
            (direct == dist) & (direct < np.inf) & ~np.eye(len(front), dtype=bool)
        )
        is_needed[n_eliminated:, n_eliminated:] = False
        tail, head = np.nonzero(is_needed)
        yield front[tail], front[head], direct[tail, head]
