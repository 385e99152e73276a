"""Compact route representation that avoids storing every edge.

A *leg* is a shortest path between two vertices within one cell of one overlay level. A *trail* is a list
of legs. A label stores the trail from its origin, and a goal stores the remaining trail to its destination.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa

from wayweave.functions.ragged import build_list_array
from wayweave.operators.graph.waves import Cell, VertexLabels, SearchBatch, WaveLabels

TRAIL_TYPE = "array<struct<level: int, cell: int, from_node: bigint, to_node: bigint>>"
# A shortcut id is the id of the cell it crosses, shifted left by this many bits, plus an index within that cell.
SHORTCUT_BITS = 32
# Search row roles: a reached vertex, a target vertex, a complete route, or a marker to resume the search.
LABEL, GOAL, ANSWER, REMINDER = range(4)

_LEG = pa.schema(
    {
        "level": pa.int32(),
        "cell": pa.int32(),
        "from_node": pa.int64(),
        "to_node": pa.int64(),
    }
)


def extend_seed_trails(
    batch: SearchBatch,
    cell: Cell,
    labels: VertexLabels,
    level: int,
    backwards: bool = False,
) -> pa.ListArray:
    """Append the leg through this cell to the trail of each label's seed, or prepend it if ``backwards``."""
    return extend_trails_to_node(
        batch.copies(labels.seed), cell.ids[labels.node], level, backwards
    )


def extend_trails_to_node(
    rows: Mapping, node: np.ndarray, level: int, backwards: bool = False
) -> pa.ListArray:
    """Append a leg to ``node`` within each row's cell to its trail, or prepend one from ``node`` if ``backwards``."""
    endpoints = (rows["node"], node)[:: -1 if backwards else 1]
    leg = _build_trails(
        np.arange(len(node)), len(node), level, rows["cell"], *endpoints
    )
    return (
        concat_trails(leg, rows["trail"])
        if backwards
        else concat_trails(rows["trail"], leg)
    )


def replace_trail_endpoint(
    trail: pa.ChunkedArray, node: np.ndarray, backwards: np.ndarray
) -> pa.ListArray:
    """Replace the last vertex of each trail with ``node``, or the first vertex where ``backwards`` is true."""
    trail = trail.combine_chunks()
    trail_index, (level, cell, start, end) = (
        trail.value_parent_indices().to_numpy(),
        trail.flatten().flatten(),
    )
    start = np.where(
        backwards[trail_index] & (np.diff(trail_index, prepend=-1) != 0),
        node[trail_index],
        start,
    )
    end = np.where(
        ~backwards[trail_index] & (np.diff(trail_index, append=-1) != 0),
        node[trail_index],
        end,
    )
    return _build_trails(trail_index, len(trail), level.to_numpy(), cell, start, end)


def answers(
    batch: SearchBatch, cell: Cell, wave_labels: WaveLabels, level: int
) -> Iterator[dict]:
    """Yield a row with the complete trail for each reached goal, and a row with ``n_labels`` for each wave."""
    goals, total_cost = wave_labels.best_goals()
    seeds, path, arc = wave_labels.paths(goals)
    start = batch.copies(seeds)
    end = batch.copies(goals)
    if level:
        middle = shortcut_paths_to_trails(cell, level, path, arc, len(goals))
    else:
        middle = _build_trails(
            np.arange(len(goals)),
            len(goals),
            0,
            start["cell"],
            start["node"],
            end["node"],
        )
    yield batch.copies(
        goals,
        role=ANSWER,
        cost=total_cost,
        key=np.inf,
        trail=concat_trails(start["trail"], middle, end["trail"]),
    )
    null_trails = pa.nulls(len(wave_labels.leaders))
    yield batch.copies(
        wave_labels.leaders,
        role=ANSWER,
        cost=np.inf,
        key=np.inf,
        trail=null_trails,
        n_labels=wave_labels.n_labels,
    )


def shortcut_paths_to_trails(
    cell: Cell, level: int, path: np.ndarray, arc: np.ndarray, n_paths: int
) -> pa.ListArray:
    """Convert shortcut paths to trails on the level below, merging consecutive shortcuts in a cell into one leg."""
    child_cell = cell.edge[arc] >> SHORTCUT_BITS
    is_leg_start = (np.diff(path, prepend=-1) != 0) | (
        np.diff(child_cell, prepend=-1) != 0
    )
    first_arc = arc[is_leg_start]
    last_arc = arc[np.roll(is_leg_start, -1)]
    endpoints = cell.ids[cell.tail[first_arc]], cell.ids[cell.head[last_arc]]
    return _build_trails(
        path[is_leg_start], n_paths, level - 1, child_cell[is_leg_start], *endpoints
    )


def concat_trails(*trails: pa.Array | pa.ChunkedArray) -> pa.ListArray:
    parts = [
        part.combine_chunks() if isinstance(part, pa.ChunkedArray) else part
        for part in trails
    ]
    trail_index = np.concatenate([part.value_parent_indices() for part in parts])
    legs = pa.concat_arrays([part.flatten().cast(pa.struct(_LEG)) for part in parts])
    order = np.argsort(trail_index, kind="stable")
    return build_list_array(trail_index[order], len(parts[0]), legs.take(order))


def _build_trails(
    trail_index: np.ndarray,
    n_trails: int,
    level: int | np.ndarray,
    *fields: np.ndarray | pa.ChunkedArray,
) -> pa.ListArray:
    legs = pa.record_batch(
        [np.full(len(trail_index), level), *map(np.asarray, fields)], _LEG.names
    ).cast(_LEG)
    return build_list_array(trail_index, n_trails, legs.to_struct_array())
