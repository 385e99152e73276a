"""Share a few searches among the many routes through a heavily used cell.

A route that leaves a cell needs only the minimum costs from its seeds to the portals; one that stays also needs the
costs to its goals. When routes outnumber these vertices, the costs between them are precomputed once. Each route
then takes the minimum sum of its own labels and the matrix entries instead of running a search.

In a city, these matrices would grow quadratically with a region's boundary. There the routes share an
:mod:`.elimination` of the cell instead, and are swept through it in small batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wayweave.operators.graph import trails
from wayweave.operators.graph.bundles import (
    bundled,
    group_by_seed,
    iter_bundle_batches,
    unbundled,
)
from wayweave.operators.graph.elimination import (
    Elimination,
    EliminationSweep,
    build_elimination_if_cheaper,
)
from wayweave.operators.graph.shortcuts import argmin_by_key
from wayweave.operators.graph.tasks import table_to_columns
from wayweave.operators.graph.trails import ANSWER, GOAL, LABEL
from wayweave.operators.graph.waves import Cell, SearchBatch

# Maximum matrix entries per lane, at eight bytes each. Routes that need more fall back to individual searches.
_MAX_ENTRIES = 8_000_000
# Minimum number of labels that matrices must save per lane to justify building them.
_LEAST_SAVING = 20_000
# Number of sums computed per block.
_SUMS_PER_BLOCK = 250_000


class CostMatrices:
    """Minimum costs within a cell from seeds to portals and ``local_goals``, and from portals to goals."""

    def __init__(
        self,
        cell: Cell,
        seeds: np.ndarray,
        goals: np.ndarray,
        local_goals: np.ndarray,
        n_searches: int,
    ):
        portals = _find_connected_portals(cell, seeds | goals)
        self._cell, self.portals = cell, cell.ids[portals]
        self._column = {LABEL: _rank_marked(seeds), GOAL: _rank_marked(goals)}
        self._row = _rank_marked(portals | local_goals)
        self._onward, n_forward = _compute_cost_matrix(
            cell, seeds, portals | local_goals
        )
        backward_costs, n_backward = _compute_cost_matrix(
            cell.backwards(), goals, portals
        )
        self._at_portals = {
            LABEL: (
                self._onward[self._row[portals]] if local_goals.any() else self._onward
            ),
            GOAL: backward_costs,
        }
        self._labels_each = max(round((n_forward + n_backward) / n_searches), 1)

    def climb(
        self, bundles: pa.Table, is_selected: np.ndarray, level: int
    ) -> Iterator[dict]:
        """Yield answers for the selected searches, and their bundles at portals that could give a cheaper route."""
        for batch in iter_bundle_batches(bundles, is_selected, len(self.portals)):
            yield from _ascend_level(
                self._cell, batch, level, self._climb_blocks, self._labels_each
            )

    def _climb_blocks(
        self,
        role_counts: np.ndarray,
        node: np.ndarray,
        cost: np.ndarray,
        bound: np.ndarray,
    ) -> Iterator:
        for searches, labels_by_role in _blocks(role_counts, len(self.portals)):
            yield from self._climb_block(labels_by_role, node, cost, bound[searches])

    def _climb_block(
        self,
        labels_by_role: dict,
        node: np.ndarray,
        cost: np.ndarray,
        bound: np.ndarray,
    ) -> Iterator[tuple]:
        """Process one block. For each role present, ``labels_by_role`` holds one row of label indices per search."""
        if len(labels_by_role) == 2:
            seeds = labels_by_role[LABEL]
            goals = labels_by_role[GOAL]
            search_idx = np.arange(len(bound))
            rows = self._row[node[goals]]
            columns = self._column[LABEL][node[seeds]]
            sums = self._onward.take(
                rows[:, :, None] * self._onward.shape[1] + columns[:, None, :]
            )
            seed, arrival_costs = _min_plus(sums, cost[seeds][:, None, :])
            goal, total = _min_plus(arrival_costs, cost[goals])
            has_answer = (total <= bound) & (total < np.inf)
            yield ANSWER, seeds[search_idx, seed[search_idx, goal]][has_answer], goals[
                search_idx, goal
            ][has_answer], total[has_answer]
            bound = np.minimum(bound, total)
        portal_results = {
            role: _min_plus(
                self._at_portals[role].take(self._column[role][node[labels]], axis=1),
                cost[labels],
            )
            for role, labels in labels_by_role.items()
        }
        for role, (best_idx, portal_costs) in portal_results.items():
            # A route that leaves the cell incurs both the exit cost and the re-entry cost.
            min_remaining = sum(
                portal_results[other][1].min(axis=0, initial=np.inf)
                for other in portal_results
                if other != role
            )
            portal, search = np.nonzero(portal_costs + min_remaining < bound)
            seed = labels_by_role[role][search, best_idx[portal, search]]
            yield role, seed, self.portals[portal], portal_costs[portal, search], bound[
                search
            ]


class SweepCosts:
    """Alternative to :class:`CostMatrices` that avoids an all-pairs table by sweeping each route from both ends."""

    def __init__(
        self,
        cell: Cell,
        seeds: np.ndarray,
        goals: np.ndarray,
        elimination: Elimination,
        traced: bool,
    ):
        self._cell = cell
        self._portals = _find_connected_portals(cell, seeds | goals)
        self._traced = traced
        directions = {
            LABEL: (elimination, seeds),
            GOAL: (elimination.backwards(), goals),
        }
        self._sweeps = {
            role: EliminationSweep(arcs, sources, self._portals)
            for role, (arcs, sources) in directions.items()
            if sources.any()
        }
        self._labels_each = max(sweep.n_rows for sweep in self._sweeps.values())

    def climb(
        self, bundles: pa.Table, is_selected: np.ndarray, level: int
    ) -> Iterator[dict]:
        """Yield answers for the selected searches, and their bundles at portals that could give a cheaper route."""
        _, first_row = np.unique(bundles["search"].to_numpy(), return_index=True)
        batch_starts = first_row[
            :: min(sweep.n_searches for sweep in self._sweeps.values())
        ]
        for batch_slice in map(slice, batch_starts, [*batch_starts[1:], len(bundles)]):
            batch = bundles[batch_slice].filter(is_selected[batch_slice])
            yield from _ascend_level(
                self._cell, batch, level, self._climb_together, self._labels_each
            )

    def _climb_together(
        self,
        role_counts: np.ndarray,
        node: np.ndarray,
        cost: np.ndarray,
        bound: np.ndarray,
    ) -> Iterator:
        search, label_role = np.divmod(
            np.repeat(np.arange(role_counts.size, dtype=np.int32), role_counts.ravel()),
            2,
        )
        is_common = np.all([sweep.is_used for sweep in self._sweeps.values()], axis=0)
        local_searches = np.flatnonzero(role_counts.all(axis=1))
        min_portal_costs = np.zeros(role_counts.shape)
        portal_results = {}
        half_paths = []
        for role in np.flatnonzero(role_counts.any(axis=0)):
            sweep, labels, column = (
                self._sweeps[role],
                np.flatnonzero(label_role == role),
                _rank_marked(role_counts[:, role] > 0),
            )
            cost_table, seed = sweep.run(
                column[search[labels]], node[labels], cost[labels], self._traced
            )
            portal_results[role] = (
                cost_table[sweep.row[self._portals]],
                labels[seed[sweep.row[self._portals]]],
            )
            min_portal_costs[role_counts[:, role] > 0, role] = portal_results[role][
                0
            ].min(axis=0, initial=np.inf)
            cost_table, seed = (
                values[sweep.row[is_common]].take(column[local_searches], axis=1)
                for values in (cost_table, seed)
            )
            half_paths.append((cost_table, seed, labels))
        if len(local_searches) and is_common.any():
            meeting_idx, total = _min_plus(
                half_paths[LABEL][0].T, half_paths[GOAL][0].T
            )
            answered = np.flatnonzero(
                (total <= bound[local_searches]) & (total < np.inf)
            )
            yield ANSWER, *(
                labels[seed[meeting_idx[answered], answered]]
                for _, seed, labels in half_paths
            ), total[answered]
            bound = bound.copy()
            bound[local_searches[answered]] = total[answered]
        for role, (portal_costs, seed) in portal_results.items():
            # A route that leaves the cell incurs both the exit cost and the re-entry cost.
            searches = np.flatnonzero(role_counts[:, role])
            min_remaining = min_portal_costs[searches, GOAL if role == LABEL else LABEL]
            column, portal = np.nonzero(
                (portal_costs + min_remaining < bound[searches]).T
            )
            labels = self._cell.ids[self._portals][portal], portal_costs[portal, column]
            yield role, seed[portal, column], *labels, bound[searches[column]]


def build_matrices_if_cheaper(
    cell: Cell, bundles: pa.Table, traced: bool = True
) -> tuple[CostMatrices | SweepCosts | None, np.ndarray]:
    """Return matrices or sweeps if cheaper than individual searches, and a mask of the bundles they cover.

    ``bundles`` must be sorted by ``search``.
    """
    _, first_row, search = np.unique(
        bundles["search"].to_numpy(), return_index=True, return_inverse=True
    )
    is_goal = bundles["role"].to_numpy() == GOAL
    component = np.full(len(first_row), len(cell.ids))
    np.minimum.at(component, search, cell.part_start[cell.find(bundles["node"])])
    is_local = (np.bincount(search, is_goal) > 0) & (np.bincount(search, ~is_goal) > 0)
    component_size = np.bincount(cell.part_start, minlength=len(cell.ids))

    def build_vertex_mask(bundle_mask: np.ndarray) -> np.ndarray:
        marks = np.zeros(len(cell.ids), dtype=bool)
        for batch in iter_bundle_batches(
            bundles.select(["search", "nodes"]), bundle_mask
        ):
            marks[cell.find(pc.list_flatten(batch["nodes"]).unique())] = True
        return marks

    def build_endpoint_masks(is_selected: np.ndarray) -> list[np.ndarray]:
        return [
            build_vertex_mask(is_selected[search] & mask)
            for mask in (~is_goal, is_goal, is_goal & is_local[search])
        ]

    def estimate_savings(is_selected: np.ndarray) -> np.ndarray:
        """Estimate the labels saved per connected component. A search that reaches its goal stops about halfway."""
        (seeds, goals, local_goals), portals = (
            build_endpoint_masks(is_selected),
            cell.portals(),
        )
        n_searches_saved = np.bincount(
            component, np.where(is_local, 0.5, 1) * is_selected, len(cell.ids)
        )
        for sources, targets in ((seeds, portals | local_goals), (goals, portals)):
            n_searches_saved -= np.minimum(
                _count_per_component(cell, sources), _count_per_component(cell, targets)
            )
        return n_searches_saved * component_size

    all_savings = estimate_savings(np.ones_like(is_local))
    nonlocal_savings = estimate_savings(~is_local).clip(0)
    n_labels = (
        np.where(is_local, 0.5, 1) * component_size[component]
    ).sum() - np.maximum(all_savings, nonlocal_savings).sum()
    if elimination := build_elimination_if_cheaper(cell, n_labels):
        return SweepCosts(
            cell,
            build_vertex_mask(~is_goal),
            build_vertex_mask(is_goal),
            elimination,
            traced,
        ), np.ones(len(bundles), dtype=bool)
    for savings in (np.maximum(all_savings, nonlocal_savings), nonlocal_savings):
        if savings.sum() >= _LEAST_SAVING:
            is_selected = savings[component] > np.where(
                is_local, nonlocal_savings[component], 0
            )
            seeds, goals, local_goals = build_endpoint_masks(is_selected)
            portals = _find_connected_portals(cell, seeds | goals)
            if (
                seeds.sum() * (portals | local_goals).sum()
                + goals.sum() * portals.sum()
                <= _MAX_ENTRIES
            ):
                return (
                    CostMatrices(cell, seeds, goals, local_goals, is_selected.sum()),
                    is_selected[search],
                )
    return None, np.zeros(len(bundles), dtype=bool)


def _ascend_level(
    cell: Cell, bundles: pa.Table, level: int, advance: Callable, labels_per_search: int
) -> Iterator[dict]:
    """Yield the answers and portal bundles computed by ``advance``, followed by each search's label count.

    ``advance`` receives the seed and goal counts per search, all their vertices and costs, and the bounds.
    """
    bundles = bundles.sort_by(
        [(name, "ascending") for name in ("search", "role", "node")]
    )
    _, first_row, search = np.unique(
        bundles["search"].to_numpy(), return_index=True, return_inverse=True
    )
    role_counts = np.zeros((len(first_row), 2), dtype=np.int64)
    np.add.at(
        role_counts,
        (search, bundles["role"].to_numpy()),
        pc.list_value_length(bundles["nodes"]).to_numpy(),
    )
    node = cell.find(pc.list_flatten(bundles["nodes"]))
    cost = pc.list_flatten(bundles["costs"]).to_numpy()
    results_by_role = {}
    for role, *values in advance(
        role_counts, node, cost, bundles["bound"].to_numpy()[first_row]
    ):
        results_by_role.setdefault(role, []).append(values)
    for role, chunks in results_by_role.items():
        values = [*map(np.concatenate, zip(*chunks))]
        if len(values[0]):
            yield (
                _build_answer_rows(bundles, level, *values)
                if role == ANSWER
                else _build_moved_bundles(bundles, level, role, *values)
            )

    metrics = {"role": ANSWER, "cost": np.inf, "n_labels": labels_per_search}
    metrics = {name: np.full(len(first_row), value) for name, value in metrics.items()}
    yield bundled(
        table_to_columns(bundles.take(first_row))
        | metrics
        | {"trail": pa.nulls(len(first_row))}
    )


def _compute_cost_matrix(
    cell: Cell, sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return the target-by-source minimum cost matrix for two vertex masks, and the number of labels used.

    Each connected component is searched from whichever side has fewer vertices.
    """
    matrix = np.full((targets.sum(), sources.sum()), np.inf)
    n_labels = 0
    is_forward = (
        _count_per_component(cell, sources) <= _count_per_component(cell, targets)
    )[cell.part_start]
    for graph, start_mask, end_mask, direction_mask, matrix_view in (
        (cell, sources, targets, is_forward, matrix.T),
        (cell.backwards(), targets, sources, ~is_forward, matrix),
    ):
        if len(starts := np.flatnonzero(start_mask & direction_mask)):
            row = _rank_marked(start_mask)[starts]
            column = _rank_marked(end_mask)
            for waves in SearchBatch.at(graph, starts, starts).spread(
                graph, np.arange(len(starts))
            ):
                n_labels += len(waves.used)
                for labels in waves.label_slices(end_mask):
                    matrix_view[row[labels.seed], column[labels.node]] = labels.cost
    return matrix, n_labels


def _blocks(
    role_counts: np.ndarray, n_portals: int
) -> Iterator[tuple[np.ndarray, dict]]:
    """Yield blocks of searches that share the same seed and goal counts, with their label indices by role."""
    offsets = (np.cumsum(role_counts) - role_counts.ravel()).reshape(role_counts.shape)
    for shape in np.unique(role_counts, axis=0):
        matching_searches = np.flatnonzero((role_counts == shape).all(axis=1))
        block_size = max(
            _SUMS_PER_BLOCK // max(shape.max() * n_portals, shape.prod(), 1), 1
        )
        for searches in np.split(
            matching_searches, range(block_size, len(matching_searches), block_size)
        ):
            roles = (role for role in (LABEL, GOAL) if shape[role])
            yield searches, {
                role: offsets[searches, role, None] + np.arange(shape[role])
                for role in roles
            }


def _min_plus(sums: np.ndarray, cost: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add ``cost`` to ``sums`` in place and return the argmin and minimum along the last axis."""
    sums += cost
    best_idx = sums.argmin(axis=-1)
    return best_idx, np.take_along_axis(sums, best_idx[..., None], axis=-1)[..., 0]


def _build_answer_rows(
    bundles: pa.Table, level: int, seed: np.ndarray, goal: np.ndarray, total: np.ndarray
) -> dict:
    start, end = (
        table_to_columns(unbundled(bundles, labels)) for labels in (seed, goal)
    )
    trail = trails.concat_trails(
        trails.extend_trails_to_node(start, end["node"], level), end["trail"]
    )
    return bundled(
        end | {"role": np.full(len(total), ANSWER), "cost": total, "trail": trail}
    )


def _build_moved_bundles(
    bundles: pa.Table,
    level: int,
    role: int,
    seed: np.ndarray,
    node: np.ndarray,
    cost: np.ndarray,
    bound: np.ndarray,
) -> dict:
    first_idx, list_columns = group_by_seed(seed, node, cost)
    seeds = table_to_columns(unbundled(bundles, seed[first_idx]))
    trail = trails.extend_trails_to_node(
        seeds, node[first_idx], level, backwards=role == GOAL
    )
    return (
        seeds
        | list_columns
        | {
            "node": node[first_idx],
            "cost": cost[first_idx],
            "bound": bound[first_idx],
            "trail": trail,
        }
    )


def _find_connected_portals(cell: Cell, marks: np.ndarray) -> np.ndarray:
    return cell.portals() & (_count_per_component(cell, marks) > 0)[cell.part_start]


def _count_per_component(cell: Cell, marks: np.ndarray) -> np.ndarray:
    """Count the marked vertices in each connected component, indexed by the component's first vertex."""
    return np.bincount(cell.part_start[marks], minlength=len(cell.ids))


def _rank_marked(marks: np.ndarray) -> np.ndarray:
    return np.cumsum(marks) - 1
