"""Vectorized shortest-path searches that a single task runs within its cell.

A *wave* is one search within one connected component of the cell. All waves in a batch advance in the same NumPy
operations, one bucket at a time (delta-stepping, Meyer and Sanders 2003). Labels are prioritized by *key*: their
cost, plus a lower bound on the remaining cost if the search has an ``aim`` (an A* landmark heuristic).

A wave whose goal lies elsewhere must label every vertex within its limits, regardless of order. It is ordered by cost
alone, which traverses the component once, whereas each narrow bucket of keys would traverse its full length again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wayweave.functions.ragged import spans
from wayweave.operators.graph.tasks import (
    Arcs,
    LocalGraph,
    table_to_columns,
    propagate_min,
    label_components,
)
from wayweave.operators.graph.walks import Walk, collect_path_arcs

# Number of labels a task holds in memory, at 16 bytes each.
_BATCH_LABELS = 1_000_000
# Narrow frontiers need many small iterations. In large cells, amortize them over this many waves, up to this label cap.
_NARROW_WAVES, _NARROW_LABELS = 48, 8_000_000
# Number of labels per output slice.
_SLICE_LABELS = 250_000
# Bucket width as a multiple of the typical arc cost, without and with a heuristic.
_BAND_ARCS, _AIMED_BAND_ARCS = 6, 1.5
_NO_ROWS = np.zeros(0, dtype=np.int64)


@dataclass(frozen=True)
class Cell:
    """A cell stored as arrays indexed by vertex, by arc (sorted by ``tail``), or by portal and neighbouring cell."""

    ids: np.ndarray
    by_id: np.ndarray
    part_start: np.ndarray
    is_named: np.ndarray
    potentials: np.ndarray | None
    tail: np.ndarray
    head: np.ndarray
    cost: np.ndarray
    edge: np.ndarray
    forward: np.ndarray
    portal: np.ndarray
    neighbour: np.ndarray
    neighbour_lanes: np.ndarray
    typical_cost: float

    @classmethod
    def of(cls, rows: pa.Table) -> Cell:
        """Build a cell from edge rows, ``portal, neighbour`` rows and named ``node`` rows."""
        # Nulls sort last.
        by_edge = pc.sort_indices(rows["edge"])[: len(rows) - rows["edge"].null_count]
        graph = LocalGraph(
            rows.select(["edge", "source", "target", "cost", "reverse_cost"]).take(
                by_edge
            )
        )
        arcs = Arcs(graph)
        is_named = np.ones(graph.size, dtype=bool)
        potentials = None
        if "node" in rows.column_names:
            nodes = rows.filter(rows["node"].is_valid())
            is_named = np.isin(graph.ids, nodes["node"].to_numpy())
            if "potentials" in rows.column_names:
                potentials = lists_to_matrix(nodes["potentials"])[
                    np.argsort(graph.find(nodes["node"].to_numpy()))
                ]
        portal_rows = rows.filter(rows["portal"].is_valid())
        portal = graph.find(portal_rows["portal"].to_numpy())
        portal_rows = table_to_columns(portal_rows.take(np.argsort(portal)))
        n_lanes = portal_rows.get(
            "neighbour_lanes", pa.nulls(len(portal), pa.int32())
        ).fill_null(1)
        return cls(
            *(graph.ids, np.argsort(graph.ids), graph.part_start, is_named, potentials),
            *(arcs.tail, arcs.head, arcs.cost, arcs.edge, arcs.forward),
            *(np.sort(portal), portal_rows["neighbour"].to_numpy(), n_lanes.to_numpy()),
            typical_cost=_median_positive_cost(arcs.cost),
        )

    @classmethod
    def of_arcs(
        cls, size: int, tail: np.ndarray, head: np.ndarray, cost: np.ndarray
    ) -> Cell:
        """Build a cell without portals from arcs between ids below ``size``. An arc's ``edge`` is its input index."""
        component = label_components(size, tail, head)
        is_used = np.zeros(size, dtype=bool)
        is_used[tail] = is_used[head] = True
        ids = np.flatnonzero(is_used)[np.argsort(component[is_used], kind="stable")]
        index = np.zeros(size, np.int64)
        index[ids] = np.arange(len(ids))
        order = np.argsort(index[tail], kind="stable")
        return cls(
            *(
                ids,
                index[is_used],
                index[component[ids]],
                np.ones(len(ids), dtype=bool),
                None,
            ),
            *(
                index[tail[order]],
                index[head[order]],
                cost[order],
                order,
                np.ones(len(order), dtype=bool),
            ),
            *(_NO_ROWS, _NO_ROWS, _NO_ROWS),
            typical_cost=_median_positive_cost(cost),
        )

    def find(self, ids: pa.ChunkedArray) -> np.ndarray:
        """Map the ids of vertices in this cell to their local indices."""
        return self.by_id[np.searchsorted(self.ids, ids.to_numpy(), sorter=self.by_id)]

    def portals(self) -> np.ndarray:
        """Return a mask of the vertices shared with another cell."""
        return np.bincount(self.portal, minlength=len(self.ids)).astype(bool)

    def backwards(self) -> Cell:
        order = np.argsort(self.head, kind="stable")
        arcs = {
            name: getattr(self, name)[order] for name in ("cost", "edge", "forward")
        }
        return replace(self, tail=self.head[order], head=self.tail[order], **arcs)


class VertexLabels(NamedTuple):
    """Labels of reached vertices. ``seed`` is the source row and ``via`` the predecessor arc, or -1 at the seed."""

    seed: np.ndarray
    node: np.ndarray
    cost: np.ndarray
    via: np.ndarray
    depth: np.ndarray

    def only(self, selection: np.ndarray) -> VertexLabels:
        return VertexLabels(*(values[selection] for values in self))


class SearchBatch:
    """A cell's ``search, node, cost`` rows, each with its search's upper ``bound`` and optional ``aim``.

    A search stops at its cheapest goal, unless it is a single wave and ``every_goal`` is set.
    """

    def __init__(self, cell: Cell, rows: pa.Table):
        self.rows = rows = rows.combine_chunks()
        _, first_row, self.search = np.unique(
            rows["search"].to_numpy(), return_index=True, return_inverse=True
        )
        self.node = cell.find(rows["node"])
        self.cost = rows["cost"].to_numpy()
        self.wave = self.search * len(cell.ids) + cell.part_start[self.node]
        # Keep bounds finite: an infinite key means no goal is reachable and must exceed any bound.
        self.bound = np.minimum(
            rows["bound"].to_numpy()[first_row], np.finfo(float).max
        )
        self.aim = (
            lists_to_matrix(rows["aim"].take(first_row))
            if "aim" in rows.column_names
            else None
        )
        self.every_goal = False
        self._potentials = cell.potentials

    @classmethod
    def at(cls, cell: Cell, search: np.ndarray, node: np.ndarray) -> SearchBatch:
        """Build a batch of zero-cost, unbounded rows at the given local vertex indices."""
        defaults = {"cost": np.zeros(len(node)), "bound": np.full(len(node), np.inf)}
        return cls(
            cell, pa.table({"search": search, "node": cell.ids[node], **defaults})
        )

    def copies(self, rows: np.ndarray, **overrides: Any) -> dict:
        """Return the columns of the given rows with ``overrides`` applied. Scalars are repeated for every row."""
        columns = {
            name: np.full(len(rows), value) if np.isscalar(value) else value
            for name, value in overrides.items()
        }
        return table_to_columns(self.rows.take(rows)) | columns

    def ahead(self, search: np.ndarray, node: np.ndarray) -> np.ndarray | float:
        """Return a lower bound on the remaining cost from each vertex to the goals of its search."""
        if self.aim is None:
            return 0.0
        # A landmark unreachable for both the vertex and the goal gives NaN, which fmax ignores.
        with np.errstate(invalid="ignore"):
            landmark_bounds = self.aim.take(search, axis=0) - self._potentials.take(
                node, axis=0
            )
        return np.fmax.reduce(
            np.ascontiguousarray(landmark_bounds.T), axis=0, initial=0.0
        )

    def spread(
        self,
        cell: Cell,
        seeds: np.ndarray,
        goals: np.ndarray = _NO_ROWS,
        key_limit: np.ndarray | None = None,
        narrow: bool = False,
    ) -> Iterator[WaveLabels]:
        """Run searches from the ``seeds`` rows, batching as many waves as the label budget allows.

        Reaching one of ``goals`` lowers the bound to the path cost plus the goal's own cost. A wave defers
        labels whose key exceeds the ``key_limit`` of its rows. Batches reuse the same buffers and reset
        only the slots they used, so a short search is cheap in a large cell. The budget scales with the cell
        only for waves that have a heuristic, or whose frontier may otherwise be ``narrow``, e.g. along a river.
        """
        seeds = seeds[
            np.lexsort((self.cost[seeds], self.node[seeds], self.wave[seeds]))
        ]
        seeds = seeds[
            np.diff(self.search[seeds] * len(cell.ids) + self.node[seeds], prepend=-1)
            > 0
        ]
        goals = goals[np.isin(self.wave[goals], self.wave[seeds])]
        goals = goals[np.argsort(self.wave[goals], kind="stable")]
        first_arc = np.append(
            0, np.cumsum(np.bincount(cell.tail, minlength=len(cell.ids)))
        )

        waves = np.unique(self.wave[seeds])
        start = waves % len(cell.ids)
        n_nodes = np.searchsorted(cell.part_start, start, side="right") - start
        weight = np.maximum(
            n_nodes, (first_arc[start + n_nodes] - first_arc[start]) // 4
        )
        budget = _BATCH_LABELS
        if narrow or self.aim is not None:
            budget = min(max(_NARROW_WAVES * len(cell.ids), budget), _NARROW_LABELS)
        splits = np.flatnonzero(np.diff(np.cumsum(weight) // budget)) + 1
        sizes = np.split(n_nodes, splits)
        n_slots = max(map(np.sum, sizes))
        buffers = (
            np.full(n_slots, np.inf),
            np.empty(n_slots, dtype=np.int32),
            np.empty(n_slots, dtype=np.int32),
        )
        row_batches = (
            np.split(rows, np.searchsorted(self.wave[rows], waves[splits]))
            for rows in (seeds, goals)
        )
        for batch_seeds, batch_goals, component_sizes in zip(*row_batches, sizes):
            if len(batch_seeds):
                batch = WaveLabels(
                    self,
                    cell,
                    first_arc,
                    batch_seeds,
                    batch_goals,
                    component_sizes,
                    buffers,
                )
                batch.run(key_limit)
                yield batch
                buffers[0][batch.used] = np.inf


class WaveLabels:
    """Labels for a batch of waves. Wave ``w`` stores the label of vertex ``v`` in slot ``shift[w] + v``.

    ``leaders`` holds one seed row per wave, and ``postponed`` holds each wave's lowest deferred key.
    """

    def __init__(
        self,
        searches: SearchBatch,
        cell: Cell,
        first_arc: np.ndarray,
        seeds: np.ndarray,
        goals: np.ndarray,
        n_nodes: np.ndarray,
        buffers: tuple[np.ndarray, ...],
    ):
        self._searches = searches
        self._cell = cell
        self._first_arc = first_arc
        self._seeds = seeds
        self._goals = goals
        self._names, first_seed = np.unique(searches.wave[seeds], return_index=True)
        self.leaders = seeds[first_seed]
        self.postponed = np.full(len(first_seed), np.inf)
        self._shift = np.cumsum(n_nodes) - n_nodes - self._names % len(cell.ids)
        self._cost, self._via, self._seed = buffers
        self.used = self._used_by = _NO_ROWS

    def run(self, key_limit: np.ndarray | None) -> None:
        searches = self._searches
        search = searches.search[self.leaders]
        (wave, slot), (goal_wave, goal_slot) = self._places(self._seeds), self._places(
            self._goals
        )
        is_goal_directed = np.isin(search, search[goal_wave]) & (
            searches.aim is not None
        )
        bucket_width = self._cell.typical_cost * np.where(
            is_goal_directed, _AIMED_BAND_ARCS, _BAND_ARCS
        )
        cost = searches.cost[self._seeds]
        goal_search = search[goal_wave]
        goal_cost = searches.cost[self._goals]
        self._cost[slot], self._via[slot], self._seed[slot] = cost, -1, self._seeds
        visited = [np.array((wave, slot), dtype=np.int32)]
        pending = (_NO_ROWS,) * 4
        first_goal = np.flatnonzero(np.diff(goal_wave, prepend=-1))
        while len(slot) or len(pending[0]):
            key = cost + searches.ahead(search[wave], slot - self._shift[wave])
            wave, slot, cost, key = queue = [
                *map(np.concatenate, zip(pending, (wave, slot, cost, key)))
            ]
            total = self._cost[goal_slot] + goal_cost
            if searches.every_goal:
                np.minimum.at(
                    searches.bound,
                    goal_search[first_goal],
                    np.maximum.reduceat(total, first_goal),
                )
            else:
                np.minimum.at(searches.bound, goal_search, total)
            is_open = (cost == self._cost[slot]) & (key <= searches.bound[search][wave])
            if key_limit is not None:
                is_deferred = is_open & (key > key_limit[self.leaders][wave])
                np.minimum.at(self.postponed, wave[is_deferred], key[is_deferred])
                is_open &= ~is_deferred
            priority = np.where(is_goal_directed[wave], key, cost)
            min_priority = np.full(len(search), np.inf)
            np.minimum.at(min_priority, wave, priority)
            in_bucket = priority <= (min_priority + bucket_width)[wave]
            active, remaining = np.flatnonzero(is_open & in_bucket), np.flatnonzero(
                is_open & ~in_bucket
            )
            pending = [values[remaining] for values in queue]
            wave, slot, cost, is_new = self._relax(
                wave[active], slot[active], cost[active]
            )
            visited.append(np.array((wave[is_new], slot[is_new]), dtype=np.int32))
        self._used_by, self.used = np.concatenate(visited, axis=1)

    @property
    def n_labels(self) -> np.ndarray:
        """The number of vertices labelled by each wave."""
        return np.bincount(self._used_by)

    def labels(self, vertex_mask: np.ndarray | None = None) -> VertexLabels:
        """Return the labels within their search's bound, without depths, optionally filtered by ``vertex_mask``."""
        return VertexLabels(*map(np.concatenate, zip(*self.label_slices(vertex_mask))))

    def label_slices(
        self, vertex_mask: np.ndarray | None = None
    ) -> Iterator[VertexLabels]:
        """Yield :meth:`labels` in slices of bounded size."""
        for start in range(0, len(self.used), _SLICE_LABELS):
            slot = self.used[start : start + _SLICE_LABELS].astype(np.int64)
            node = slot - self._shift[self._used_by[start : start + _SLICE_LABELS]]
            if vertex_mask is not None:
                selected = np.flatnonzero(vertex_mask[node])
                slot, node = slot[selected], node[selected]
            labels = VertexLabels(
                self._seed[slot],
                node,
                self._cost[slot],
                self._via[slot],
                np.zeros(len(slot), np.int32),
            )
            yield labels.only(
                labels.cost <= self._searches.bound[self._searches.search[labels.seed]]
            )

    def trees(self, depth_by_row: np.ndarray) -> VertexLabels:
        """Return :meth:`labels` as shortest-path trees, breaking cost ties by the shallowest predecessor.

        The tie-break is the same in every pass and cell, so zero-cost edges cannot form a cycle. A non-root seed
        also gets a predecessor arc if it is reachable within the cell at the same cost.
        """
        labels, cell = self.labels(), self._cell
        labels = labels.only(np.argsort(self._places(labels.seed, labels.node)[1]))
        slot = self._places(labels.seed, labels.node)[1]
        tail, arc = self._arcs_from(labels.node)
        head_slot = (slot - labels.node)[tail] + cell.head[arc]
        head = np.minimum(np.searchsorted(slot, head_slot), len(slot) - 1)
        is_tight = (slot[head] == head_slot) & (
            labels.cost[tail] + cell.cost[arc] == labels.cost[head]
        )
        tail = tail[is_tight]
        arc = arc[is_tight]
        head = head[is_tight]

        depth = propagate_min(
            np.where(labels.via < 0, depth_by_row[labels.seed], np.inf),
            tail,
            head,
            step=1,
        )
        order = np.lexsort((depth[tail], head))
        best = order[(np.diff(head[order], prepend=-1) > 0) & (depth[head[order]] > 0)]
        labels.via[head[best]], depth[head[best]] = arc[best], depth[tail[best]] + 1
        return labels._replace(depth=depth.astype(np.int32))

    def best_goals(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and total cost of each wave's cheapest goal, if it is within the search's bound."""
        wave, slot = self._places(self._goals)
        total = self._cost[slot] + self._searches.cost[self._goals]
        order = np.lexsort((total, wave))
        best = order[np.diff(wave[order], prepend=-1) > 0]
        best = best[
            total[best]
            <= self._searches.bound[self._searches.search[self._goals[best]]]
        ]
        return self._goals[best], total[best]

    def reached_goals(self) -> np.ndarray:
        """Return the row indices of the goals that have a label."""
        return self._goals[self._cost[self._places(self._goals)[1]] < np.inf]

    def paths(self, goals: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each reached goal's seed row, plus the path indices and arcs, ordered from seed to goal."""
        (path, arc), start = (
            collect_path_arcs(self.walk(goals)),
            self._searches.node[goals],
        )
        is_first = np.diff(path, prepend=-1) > 0
        start[path[is_first]] = self._cell.tail[arc[is_first]]
        return self._seed[self._places(goals, start)[1]], path, arc

    def walk(self, goals: np.ndarray) -> Walk:
        """Backtrack along predecessor arcs from each reached goal to its seed."""
        (wave, slot), path = self._places(goals), np.arange(len(goals))
        while len(path := path[self._via[slot[path]] >= 0]):
            yield path, (arc := self._via[slot[path]])
            slot[path] = self._shift[wave[path]] + self._cell.tail[arc]

    def leads_to(self, is_target: np.ndarray) -> np.ndarray:
        """Return a mask of the arcs on any wave's path to a target vertex."""
        shift = self._shift[self._used_by]
        via = self._via.copy()
        at_target = is_target[self.used - shift]
        slot = self.used[at_target]
        shift = shift[at_target]
        is_on_path = np.zeros(len(self._cell.tail), dtype=bool)
        while len(active := np.flatnonzero(via[slot] >= 0)):
            arc, shift = via[slot[active]], shift[active]
            # Clear visited predecessors so that merging paths are traversed only once.
            is_on_path[arc], via[slot] = True, -1
            slot, first_index = np.unique(
                shift + self._cell.tail[arc], return_index=True
            )
            shift = shift[first_index]
        return is_on_path

    def _places(
        self, rows: np.ndarray, node: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's wave index and the slot of ``node``, which defaults to the row's own vertex."""
        wave = np.searchsorted(self._names, self._searches.wave[rows])
        return wave, self._shift[wave] + (
            self._searches.node[rows] if node is None else node
        )

    def _arcs_from(self, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        start = self._first_arc[node]
        return spans(start, self._first_arc[node + 1] - start)

    def _relax(
        self, wave: np.ndarray, slot: np.ndarray, cost: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Relax the labels' outgoing arcs. Return wave, slot and cost of improved labels, and a mask of new ones."""
        shift = self._shift[wave]
        parent, arc = self._arcs_from(slot - shift)
        new_cost = cost[parent] + self._cell.cost[arc]
        head = shift[parent] + self._cell.head[arc]

        improved = np.flatnonzero(new_cost < self._cost[head])
        parent = parent[improved]
        arc = arc[improved]
        new_cost = new_cost[improved]
        head = head[improved]
        is_new = self._cost[head] == np.inf
        np.minimum.at(self._cost, head, new_cost)
        is_cheapest = new_cost == self._cost[head]
        self._via[head[is_cheapest]] = arc[is_cheapest]
        selected = np.flatnonzero(self._via[head] == arc)
        parent, head = parent[selected], head[selected]
        self._seed[head] = self._seed[slot[parent]]
        return wave[parent], head, new_cost[selected], is_new[selected]


def lists_to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    lists = lists.combine_chunks()
    lists = (
        lists.dictionary_decode() if isinstance(lists, pa.DictionaryArray) else lists
    )
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _median_positive_cost(cost: np.ndarray) -> float:
    positive = cost[cost > 0]
    return np.median(positive, overwrite_input=True) if len(positive) else np.inf
