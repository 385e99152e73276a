"""Propagate searches across cells.

Cells are packed and partitioned once and are not shuffled between passes. The state of all searches is a single
table of portal labels, which each pass cogroups with the cells. A cell continues every search that has labels ready
and sends each changed portal label to the other cells that share the portal. Cells are redistributed across more
sub-partitions (*lanes*) only if a task accumulates too many labels.

A pending label is prioritized by its ``key``, which is set to infinity once the label is processed. Labels are
scheduled in global bands: a pass processes only the keys within about one cell-crossing cost of the global minimum.
This keeps an expensive label from propagating to more cells before a cheaper one arrives to replace it.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wayweave.functions.ragged import spans
from wayweave.operators.graph import trails
from wayweave.operators.graph.lanes import Lanes
from wayweave.operators.graph.tasks import table_to_columns
from wayweave.operators.graph.trails import GOAL, LABEL, REMINDER
from wayweave.operators.graph.waves import Cell, VertexLabels, SearchBatch
from wayweave.scratch import materialize_and_aggregate, release

_logger = logging.getLogger(__name__)

# In one pass, a goal-directed search explores keys up to this multiple of its minimum key.
GOAL_DIRECTED_STRETCH = 1.2

# The ``sender`` of a label supplied by the caller rather than by a cell.
_CALLER = -1
_PROGRESS_SQL = "array(min(nullif(key, double('inf'))), max(nullif(key, double('inf'))), coalesce(max(lane_rows), 0))"
# Key limits for the passes between two materializations of the state, in band widths above the minimum key.
_BAND_SHARES = (1, 1.5, 2)
# The band widens by this factor while labels are pending beyond it, so that widely spread keys need few passes.
_BAND_GROWTH_FACTOR = 2


def run_until_settled(
    lanes: Lanes,
    prepare_state: Callable[[DataFrame], DataFrame] | None = None,
    level: int = 0,
    as_trees: bool = False,
) -> DataFrame:
    """Advance the requests (``search, role, node, cost, bound``) of resident lanes until no label is pending.

    Labels inherit all other columns from their originating seed, and extend its ``trail`` if it has one.
    ``prepare_state`` transforms the state before each pass. It gives each goal-directed search (one with an ``aim``)
    its own ``reach``, the maximum key to process, which replaces the global band. ``depth`` is computed only if
    ``as_trees`` is set.
    """
    key_sql = f"IF(role = {LABEL}, cost, double('inf')) AS key"
    state = lanes.requests.selectExpr(
        "*",
        "0 AS depth",
        f"{_CALLER} AS sender",
        "0 AS turn",
        key_sql,
        "0 AS lane_rows",
    )
    schema, pass_ids, limits, crossing_cost, band = (
        state.schema.toNullable(),
        count(1),
        [math.inf],
        0.0,
        0.0,
    )
    while True:
        previous_state = state
        for limit in limits:
            kernel = partial(
                advance,
                turn=next(pass_ids),
                limit=limit,
                level=level,
                as_trees=as_trees,
            )
            state = lanes.cogroup(
                prepare_state(state) if prepare_state else state, kernel, schema
            )
        state, (min_key, max_key, max_lane_rows) = materialize_and_aggregate(
            state, _PROGRESS_SQL
        )
        release(previous_state)
        state = lanes.relieved(state, max_lane_rows)
        _logger.info(
            "search passes took the keys up to %s and left those from %s to %s",
            limits,
            min_key,
            max_key,
        )
        if min_key is None:
            return state
        # Estimate the cost of crossing a cell from the first pass.
        crossing_cost = crossing_cost or max_key
        band = max(
            crossing_cost,
            (
                band * _BAND_GROWTH_FACTOR
                if max_key > min_key + band
                else band / _BAND_GROWTH_FACTOR
            ),
        )
        limits = [min_key + band * multiplier for multiplier in _BAND_SHARES]


def advance(
    cell: Cell, rows: pa.Table, turn: int, limit: float, level: int, as_trees: bool
) -> Iterator[dict]:
    """Run one pass in one lane, yielding the retained state rows, new portal messages and any goal results."""
    batch = SearchBatch(
        cell,
        drop_stale_labels(
            pa.table(
                table_to_columns(rows) | {"lane_rows": np.full(len(rows), len(rows))}
            )
        ),
    )
    role, sender, key, depth = (
        batch.rows[name].to_numpy() for name in ("role", "sender", "key", "depth")
    )
    is_local = (role == LABEL) & (sender == batch.rows["cell"].to_numpy())
    is_pending = key <= batch.bound[batch.search]
    key_limits = None
    if batch.aim is not None:
        # Restarting repeats work, so defer a REMINDER row until its wavefront can advance substantially.
        limit = batch.rows["reach"].to_numpy() / np.where(
            role == REMINDER, math.sqrt(GOAL_DIRECTED_STRETCH), 1
        )
        key_limits = _compute_key_limits(batch, cell, np.flatnonzero(role == LABEL))
    is_ready = is_pending & (key <= limit)
    # A wavefront continues from its new labels only, unless it must build full trees or resume deferred work.
    needs_restart = np.isin(
        batch.wave, batch.wave[is_ready & (as_trees | (role == REMINDER))]
    )
    is_scheduled = needs_restart | (
        is_pending & (role == LABEL) & np.isin(batch.wave, batch.wave[is_ready])
    )
    is_pending &= ~is_scheduled
    retained = np.flatnonzero(is_pending | (role != REMINDER))
    yield batch.copies(retained, key=np.where(is_pending, key, np.inf)[retained])

    seeds = np.flatnonzero(is_scheduled & (role == LABEL) & ~is_local)
    goals = np.flatnonzero(role == GOAL)
    existing = np.flatnonzero(
        is_local if as_trees else (role == LABEL) & (sender != _CALLER)
    )
    is_portal = cell.portals()
    for wavefronts in batch.spread(cell, seeds, goals, key_limits, narrow=True):
        labels = wavefronts.trees(depth) if as_trees else wavefronts.labels(is_portal)
        labels = labels.only(
            is_portal[labels.node]
            & ((labels.via >= 0) | (sender[labels.seed] == _CALLER))
        )
        yield _build_portal_messages(
            batch, cell, _changed(batch, labels, existing), turn, level
        )
        deferred = np.flatnonzero(wavefronts.postponed < np.inf)
        yield batch.copies(
            wavefronts.leaders[deferred],
            role=REMINDER,
            key=wavefronts.postponed[deferred],
        )
        if "trail" in rows.column_names:
            yield from trails.answers(batch, cell, wavefronts, level)


def fill_in(cell: Cell, rows: pa.Table, as_trees: bool) -> Iterator[dict]:
    """Yield labels for a cell's named vertices, computed from its settled portal labels.

    Each portal is emitted only by the cell that sent its best label.
    """
    batch = SearchBatch(cell, drop_stale_labels(rows))
    sender, cell_id, depth = (
        batch.rows[name].to_numpy() for name in ("sender", "cell", "depth")
    )
    search_node_keys = _encode_search_node(batch.search, batch.node)
    order = np.lexsort(
        (np.where(sender == _CALLER, cell_id, sender), depth, search_node_keys)
    )
    best = order[np.diff(search_node_keys[order], prepend=-1) > 0]
    remote_keys = search_node_keys[
        best[(sender[best] != cell_id[best]) & (sender[best] != _CALLER)]
    ]

    # A root has no incoming arc, so append a sentinel entry for it.
    arcs = [np.append(values, -1) for values in (cell.tail, cell.edge, cell.cost)]
    is_portal = cell.portals()

    def iter_labels() -> Iterator[VertexLabels]:
        for wavefronts in batch.spread(
            cell, order[sender[order] != cell_id[order]], narrow=True
        ):
            yield from (
                [wavefronts.trees(depth)]
                if as_trees
                else wavefronts.label_slices(cell.is_named)
            )

    for labels in iter_labels():
        should_emit = cell.is_named[labels.node]
        portal_idx = np.flatnonzero(is_portal[labels.node])
        should_emit[portal_idx] &= ~np.isin(
            _encode_search_node(
                batch.search[labels.seed[portal_idx]], labels.node[portal_idx]
            ),
            remote_keys,
        )
        labels = labels.only(should_emit)
        pred, edge, cost = (values[labels.via] for values in arcs)
        yield {
            **{name: batch.rows[name].take(labels.seed) for name in ("search", "root")},
            "node": cell.ids[labels.node],
            "pred": cell.ids[np.where(pred < 0, labels.node, pred)],
            "edge": edge,
            "cost": np.maximum(cost, 0),
            "depth": labels.depth,
            "agg_cost": labels.cost,
        }


def drop_stale_labels(rows: pa.Table) -> pa.Table:
    """Drop labels superseded by their sender or dominated by a cheaper label, and sort the rows deterministically."""
    sort_keys = [(name, "ascending") for name in ("role", "search", "node", "sender")]
    rows = rows.sort_by([*sort_keys, ("turn", "descending"), ("cost", "ascending")])
    role, search, node, sender = (rows[name].to_numpy() for name, _ in sort_keys)
    cost = rows["cost"].to_numpy()
    is_group_start = np.append(
        True,
        (role[1:] != role[:-1]) | (search[1:] != search[:-1]) | (node[1:] != node[:-1]),
    )
    is_latest = is_group_start | np.append(True, sender[1:] != sender[:-1])
    is_cheapest = (
        cost
        == np.minimum.reduceat(cost, np.flatnonzero(is_group_start))[
            np.cumsum(is_group_start) - 1
        ]
    )
    return rows.filter((role != LABEL) | (is_latest & is_cheapest)).sort_by("depth")


def _compute_key_limits(
    batch: SearchBatch, cell: Cell, label_rows: np.ndarray
) -> np.ndarray:
    """Return the maximum key that each row's wavefront may explore.

    A wavefront that cannot leave the cell has no limit, since it need not wait for others.
    """
    search = batch.search[label_rows]
    min_key = np.full(len(batch.bound), np.inf)
    np.minimum.at(
        min_key,
        search,
        batch.cost[label_rows] + batch.ahead(search, batch.node[label_rows]),
    )
    key_limits = np.maximum(
        batch.rows["reach"].to_numpy(), GOAL_DIRECTED_STRETCH * min_key[batch.search]
    )
    return np.where(
        np.isin(cell.part_start[batch.node], cell.part_start[cell.portal]),
        key_limits,
        np.inf,
    )


def _changed(
    batch: SearchBatch, labels: VertexLabels, existing: np.ndarray
) -> VertexLabels:
    """Return the labels that are new, cheaper than their ``existing`` row, or equal in cost at a different depth."""
    _, new_idx, old_idx = np.intersect1d(
        _encode_search_node(batch.search[labels.seed], labels.node),
        _encode_search_node(batch.search, batch.node)[existing],
        return_indices=True,
    )
    cost = batch.cost[existing[old_idx]]
    depth = batch.rows["depth"].to_numpy()[existing[old_idx]]
    is_changed = np.ones(len(labels.node), dtype=bool)
    is_changed[new_idx] = (labels.cost[new_idx] < cost) | (
        (labels.cost[new_idx] == cost) & (labels.depth[new_idx] != depth)
    )
    return labels.only(is_changed)


def _build_portal_messages(
    batch: SearchBatch, cell: Cell, labels: VertexLabels, turn: int, level: int
) -> dict:
    """Build one message per label and cell sharing its portal. The sender's own copy only records what was sent."""
    key = labels.cost + batch.ahead(batch.search[labels.seed], labels.node)
    start, end = (
        np.searchsorted(cell.portal, labels.node, side) for side in ("left", "right")
    )
    label_idx, neighbour_idx = spans(
        start, (end - start) * (key <= batch.bound[batch.search[labels.seed]])
    )
    labels, sender = labels.only(label_idx), batch.rows["cell"][0].as_py()
    trail = (
        {"trail": trails.extend_seed_trails(batch, cell, labels, level)}
        if "trail" in batch.rows.column_names
        else {}
    )
    return batch.copies(
        labels.seed,
        cell=cell.neighbour[neighbour_idx],
        n_lanes=cell.neighbour_lanes[neighbour_idx],
        node=cell.ids[labels.node],
        cost=labels.cost,
        depth=labels.depth,
        sender=sender,
        turn=turn,
        key=np.where(cell.neighbour[neighbour_idx] == sender, np.inf, key[label_idx]),
        **trail,
    )


def _encode_search_node(search: np.ndarray, node: np.ndarray) -> np.ndarray:
    """Pack lane-local search and vertex indices into a single integer key."""
    return search << 32 | node
