"""Shortest paths for a table of origin-destination pairs on an :class:`~wayweave.operators.graph.overlay.Overlay`.

1. **Ascend.** On each level, a pair searches forwards through its origin cell and backwards through its destination
   cell, then passes the portals it reaches to the next level. If both ends are in one cell, the searches may meet.
   A short trip terminates as soon as no portal is closer than its destination. Pairs in a heavily used cell share
   its cost :mod:`.matrices` or its :mod:`.elimination` instead, and all labels are shuffled in :mod:`.bundles`.
2. **Cross.** On the top level, the frontier expands from the origin side to the destination side, guided by
   landmarks if available.
3. **Unpack.** Each leg of the best trail is searched again in its own cell. This yields the legs on the level below,
   and eventually the edges. All legs from or to the same portal share a search.

The number of passes therefore depends on the number of levels rather than on route length. Pairs that can share work
are colocated in groups of at most a few thousand, so a hot origin or a busy motorway does not cause skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayweave.functions.ragged import build_list_array
from wayweave.operators.graph import trails
from wayweave.operators.graph.bundles import (
    bundled,
    explode_bundles,
    iter_bundle_batches,
    unbundled,
)
from wayweave.operators.graph.elimination import (
    Elimination,
    trace_sweep_paths,
    build_elimination_if_cheaper,
)
from wayweave.operators.graph.frontier import GOAL_DIRECTED_STRETCH, run_until_settled
from wayweave.operators.graph.landmarks import (
    compute_goal_potentials,
    with_goal_potentials,
)
from wayweave.operators.graph.lanes import N_KINS, Lanes
from wayweave.operators.graph.matrices import build_matrices_if_cheaper
from wayweave.operators.graph.overlay import Overlay
from wayweave.operators.graph.tasks import table_to_columns, extend_schema
from wayweave.operators.graph.trails import ANSWER, GOAL, LABEL, TRAIL_TYPE
from wayweave.operators.graph.walks import iter_path_batches
from wayweave.operators.graph.waves import Cell, VertexLabels, SearchBatch, WaveLabels
from wayweave.scratch import (
    materialize,
    materialize_and_count,
    materialize_and_aggregate,
)

OD_PAIR_COLUMNS = ["from_node", "to_node"]
STEPS_TYPE = "array<struct<node: bigint, edge: bigint, forward: boolean, cost: double>>"

# Number of portal labels a task buffers before deciding which to pass to the next level.
_ASCENT_BATCH_LABELS = 250_000
# Number of legs whose steps a task buffers at a time, provided the legs are short.
_LEGS_PER_BATCH = 1024
# In smaller connected components, a search is too fast to justify a second pass in reverse.
_MIN_REVERSED_COMPONENT_SIZE = 1000

# A batch of paths: (leg indices, path index of each arc, arc indices).
_Paths = tuple[np.ndarray, np.ndarray, np.ndarray]


def shortest_paths(overlay: Overlay, requests: DataFrame) -> DataFrame:
    """Return the routable requests (``from_node, to_node``, ...) with ``total_cost``, ``n_labels`` and ``steps``.

    Each step holds the ``node`` it leaves, its ``edge``, whether the edge is traversed ``forward``, and its ``cost``.
    No path repeats a vertex. ``n_labels`` measures search effort: the number of times a vertex was labelled before
    the cost was known, with shared labels divided among their pairs. Requests with null, equal, unknown or
    disconnected endpoints are dropped. Duplicate pairs are routed once.
    """
    return requests.join(
        _unpack_shortcuts(overlay, _find_best_trails(overlay, requests)),
        OD_PAIR_COLUMNS,
    )


def least_costs(overlay: Overlay, requests: DataFrame) -> DataFrame:
    """Like :func:`shortest_paths`, but skip path reconstruction and omit ``steps``."""
    return requests.join(
        _find_best_trails(overlay, requests, traced=False).select("route.*"),
        OD_PAIR_COLUMNS,
    )


def explode_path_steps(paths: DataFrame, key: str) -> DataFrame:
    """Return one row per step (``key, path_seq, node, edge, cost, agg_cost``), ending each path with ``edge`` -1."""
    final_step_sql = "struct(to_node AS node, -1L AS edge, true AS forward, 0D AS cost)"
    window_sql = f"PARTITION BY {key} ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return paths.selectExpr(
        key, f"posexplode(concat(steps, array({final_step_sql}))) AS (pos, step)"
    ).selectExpr(
        key,
        "pos + 1 AS path_seq",
        "step.node",
        "step.edge",
        "step.cost",
        f"coalesce(sum(step.cost) OVER ({window_sql}), 0D) AS agg_cost",
    )


def _find_best_trails(
    overlay: Overlay, requests: DataFrame, traced: bool = True
) -> DataFrame:
    """Return ``search, route, trail`` for each distinct pair that has a path.

    ``route`` holds the endpoints, cost and label count. If ``traced`` is false, only a trail's endpoints are reliable.
    """
    pairs = requests.filter("from_node != to_node").select(*OD_PAIR_COLUMNS).distinct()
    node_cells = overlay.levels[0].vertices.selectExpr("node", "cells[0]")
    for end in ("from", "to"):
        pairs = pairs.join(node_cells.toDF(f"{end}_node", f"{end}_cell"), f"{end}_node")
    pairs, n_active = materialize_and_count(
        pairs.withColumn("search", F.monotonically_increasing_id())
    )
    rows = pairs.selectExpr(
        "search",
        f"stack(2, {LABEL}, from_cell, from_node, {GOAL}, to_cell, to_node) AS (role, cell, node)",
        "0D AS cost",
        "double('inf') AS bound",
        f"CAST(array() AS {TRAIL_TYPE}) AS trail",
        "0L AS n_labels",
        "from_node AS origin",
        "from_cell",
        "to_cell",
    ).selectExpr("*", "array(node) AS nodes", "array(cost) AS costs")
    level_results = [rows.limit(0)]
    schema = rows.schema.toNullable()
    for level, bits in enumerate(overlay.bits):
        if n_active:
            lanes = Lanes(
                overlay.levels[level], _with_search_group(overlay, rows, level)
            )
            level_rows = lanes.stream(
                partial(climb_in_bundles, level=level, traced=traced), schema
            )
            level_rows, n_active = materialize_and_count(
                level_rows, where=f"role = {LABEL}"
            )
            rows = level_rows.filter(f"role != {ANSWER}").withColumn(
                "cell", F.shiftright("cell", bits)
            )
            level_results.append(level_rows)
    if n_active:
        level_results.append(_search_across_cells(overlay, rows, traced))

    endpoints_sql = "trail[0].from_node, element_at(trail, -1).to_node"
    return (
        reduce(
            DataFrame.union,
            (
                rows.select("search", "role", "cost", "trail", "n_labels")
                for rows in level_results
            ),
        )
        .filter(f"role = {ANSWER}")
        .groupBy("search")
        .agg(
            F.expr("min(struct(cost AS total_cost, trail)) AS best"),
            F.expr("sum(n_labels) AS n_labels"),
        )
        .filter("best.trail IS NOT NULL")
        .select("search", "n_labels", "best.*")
        .selectExpr(
            "search", f"struct({endpoints_sql}, total_cost, n_labels) AS route", "trail"
        )
    )


def _with_search_group(overlay: Overlay, bundles: DataFrame, level: int) -> DataFrame:
    """Add the group key ``kin``: by origin subcell for searches starting in this cell, else by destination subcell."""
    is_origin_cell_sql = f"from_cell >> {sum(overlay.bits[:level])} = cell"
    if level:
        subcell_sql = f"IF({is_origin_cell_sql}, from_cell, to_cell) >> {sum(overlay.bits[: level - 1])}"
        group_key_sql = (
            f"pmod(2 * ({subcell_sql}) + int({is_origin_cell_sql}), {N_KINS})"
        )
    else:
        # Cross-cell searches share work at the portals; same-cell searches share it by origin.
        group_key_sql = (
            f"IF(from_cell = to_cell, 2 + pmod(hash(origin), {N_KINS - 2}), role)"
        )
    return bundles.selectExpr("*", f"{group_key_sql} AS kin")


def _search_across_cells(overlay: Overlay, rows: DataFrame, traced: bool) -> DataFrame:
    top_graph = overlay.levels[-1]
    level = len(overlay.bits)
    if level and not top_graph.is_cut:
        # No search can leave its cell, so all of them finish in a single pass.
        lanes = Lanes(
            top_graph, _with_search_group(overlay, rows, level), overlay.landmarks
        )
        kernel = partial(climb_in_bundles, level=level, traced=traced)
        return materialize(lanes.stream(kernel, rows.schema.toNullable()))
    if overlay.landmarks is not None:
        rows = materialize(
            rows.join(
                compute_goal_potentials(
                    explode_bundles(rows.filter(f"role = {GOAL}")), overlay.landmarks
                ),
                "search",
            )
        )
    lanes = Lanes(
        top_graph,
        explode_bundles(rows).drop("origin", "from_cell", "to_cell"),
        overlay.landmarks,
        everywhere=True,
    )
    with lanes.resident():
        return run_until_settled(lanes, _share_bounds_and_prune, level=level)


def _share_bounds_and_prune(state: DataFrame) -> DataFrame:
    """Propagate each search's best known cost to all cells, and prune searches that cannot improve on it."""
    search_aggs = {
        "bound": f"min(IF(role = {ANSWER}, least(cost, bound), bound))",
        "lowest": "min(key)",
        "has_goal": f"bool_or(role = {GOAL})",
    }
    return (
        state.withColumns(
            {
                name: F.expr(f"{sql} OVER (PARTITION BY search)")
                for name, sql in search_aggs.items()
            }
        )
        .filter(f"role = {ANSWER} OR (has_goal AND lowest < bound)")
        .selectExpr(*state.columns, f"lowest * {GOAL_DIRECTED_STRETCH}D AS reach")
    )


def _unpack_shortcuts(overlay: Overlay, routes: DataFrame) -> DataFrame:
    def explode_legs(rows: DataFrame) -> DataFrame:
        legs = rows.selectExpr(
            "search", "route", "position", "posexplode(trail) AS (pos, leg)"
        )
        legs = legs.selectExpr(
            "search", "route", "array_append(position, pos) AS position", "leg.*"
        )
        return legs.filter("from_node != to_node")

    def unpack_legs(legs: DataFrame, level: int) -> DataFrame:
        landmarks = overlay.landmarks if level == len(overlay.bits) else None
        # Ascending legs end at a portal. All other legs start at a portal or at the origin.
        hub_sql = "IF(position = array(0, level) AND to_node != route.to_node, to_node, from_node)"
        lanes = Lanes(
            overlay.levels[level],
            legs.selectExpr("*", f"pmod(hash({hub_sql}), {N_KINS}) AS kin"),
            landmarks,
        )
        path_field_ddl = f"trail {TRAIL_TYPE}" if level else f"steps {STEPS_TYPE}"
        schema = extend_schema(
            legs.select("search", "route", "position"), path_field_ddl
        )
        return lanes.stream(partial(follow_legs, level=level), schema)

    legs, level = materialize_and_aggregate(
        explode_legs(routes.selectExpr("*", "array(0) AS position")), "max(level)"
    )
    while level:
        lower_legs = explode_legs(unpack_legs(legs.filter(f"level = {level}"), level))
        legs, level = materialize_and_aggregate(
            legs.filter(f"level < {level}").union(lower_legs), "max(level)"
        )
    return _concat_legs(unpack_legs(legs, 0))


def _concat_legs(legs: DataFrame) -> DataFrame:
    """Concatenate the ``steps`` of each ``route`` in ``position`` order and remove any cycles."""
    # Legs are found independently, so with zero-cost edges a later leg may revisit a vertex of an earlier one.
    has_cycle_sql = "size(array_distinct(steps.node)) < size(steps)"
    repeated_nodes_sql = "filter(visits, (node, i) -> node = get(visits, i - 1))"
    first_visit_sql = "int(array_position(path.node, node))"
    last_visit_sql = "size(path) + 1 - int(array_position(reverse(path.node), node))"
    remove_cycles_sql = f"""aggregate(array_intersect(steps.node, {repeated_nodes_sql}), steps, (path, node) ->
        IF({first_visit_sql} > 0, concat(slice(path, 1, {first_visit_sql} - 1), slice(path, {last_visit_sql}, size(path))), path))"""
    first_arrival_sql = "int(array_position(steps.node, to_node))"
    return (
        legs.groupBy("route")
        .agg(
            F.expr(
                "flatten(sort_array(collect_list(struct(position, steps))).steps) AS steps"
            )
        )
        .select("route.*", "steps")
        .withColumn(
            "steps",
            F.expr(
                f"IF({first_arrival_sql} > 0, slice(steps, 1, {first_arrival_sql} - 1), steps)"
            ),
        )
        .withColumn(
            "visits", F.expr(f"IF({has_cycle_sql}, sort_array(steps.node), NULL)")
        )
        .withColumn("steps", F.expr(f"IF(visits IS NULL, steps, {remove_cycles_sql})"))
        .drop("visits")
    )


def climb_in_bundles(
    cell: Cell, bundles: pa.Table, level: int, traced: bool = True
) -> Iterator[dict]:
    """Like :func:`climb_out`, but with bundles as input and output.

    Searches share work when that is cheaper. The rest are goal-directed if the cell has potentials.
    If ``traced`` is false, swept searches emit one bundle per role, regardless of which seeds their labels came from.
    """
    if (np.diff(bundles["search"].to_numpy()) < 0).any():
        bundles = bundles.sort_by("search")
    matrices, is_shared = build_matrices_if_cheaper(cell, bundles, traced)
    if matrices:
        yield from matrices.climb(bundles, is_shared, level)
    for rows in map(unbundled, iter_bundle_batches(bundles, ~is_shared)):
        yield from map(
            bundled,
            climb_out(
                cell,
                rows if cell.potentials is None else with_goal_potentials(cell, rows),
                level,
            ),
        )


def climb_out(cell: Cell, rows: pa.Table, level: int) -> Iterator[dict]:
    """Search from a lane's labels to its goals, and advance both to portals that could give a cheaper route."""
    rows = rows.sort_by([("search", "ascending"), ("node", "ascending")])
    is_portal = cell.portals()
    _, first_rows = np.unique(rows["search"].to_numpy(), return_index=True)
    batch_starts = first_rows[
        :: max(_ASCENT_BATCH_LABELS // max(is_portal.sum(), 1), 1)
    ]
    for start, end in zip(batch_starts, [*batch_starts[1:], len(rows)]):
        yield from _ascend_level(
            cell, SearchBatch(cell, rows[start:end]), is_portal, level
        )


def _ascend_level(
    cell: Cell, batch: SearchBatch, is_portal: np.ndarray, level: int
) -> Iterator[dict]:
    seeds, goals = (
        np.flatnonzero(batch.rows["role"].to_numpy() == role) for role in (LABEL, GOAL)
    )

    def get_portal_labels(waves: WaveLabels) -> VertexLabels:
        labels = waves.labels(is_portal)
        return labels.only(labels.cost < batch.bound[batch.search[labels.seed]])

    def compute_min_portal_costs(
        endpoints: np.ndarray, portal_labels: list[VertexLabels]
    ) -> np.ndarray:
        """Return each search's minimum cost between ``endpoints`` and a portal, or 0 if they are in another cell."""
        min_costs = np.zeros(len(batch.bound))
        min_costs[batch.search[endpoints]] = np.inf
        for labels in portal_labels:
            np.minimum.at(min_costs, batch.search[labels.seed], labels.cost)
        return min_costs

    exit_labels = []
    for waves in batch.spread(cell, seeds, goals):
        yield from trails.answers(batch, cell, waves, level)
        exit_labels.append(get_portal_labels(waves))
    # A route that leaves the cell incurs both the exit cost and the re-entry cost.
    best_costs, batch.bound = batch.bound, batch.bound - compute_min_portal_costs(
        seeds, exit_labels
    )
    active_goals = goals[batch.cost[goals] < batch.bound[batch.search[goals]]]
    entry_labels = [
        get_portal_labels(waves)
        for waves in batch.spread(cell.backwards(), active_goals)
    ]
    exit_bound = best_costs - compute_min_portal_costs(goals, entry_labels)
    exit_labels = [
        labels.only(labels.cost < exit_bound[batch.search[labels.seed]])
        for labels in exit_labels
    ]
    for backwards, label_batches in ((False, exit_labels), (True, entry_labels)):
        for labels in label_batches:
            updated_columns = {
                "node": cell.ids[labels.node],
                "cost": labels.cost,
                "bound": best_costs[batch.search[labels.seed]],
            }
            trail = trails.extend_seed_trails(batch, cell, labels, level, backwards)
            yield batch.copies(
                labels.seed, **updated_columns, trail=trail, seed=labels.seed
            )


def follow_legs(cell: Cell, rows: pa.Table, level: int) -> Iterator[dict]:
    """Unpack each leg into its ``steps`` or, above level 0, into its ``trail`` on the level below.

    Each leg is searched from whichever endpoint it shares with more legs, in a single search with those legs. If
    many searches still remain, they are batched into elimination sweeps.
    """
    rows, n_vertices = rows.combine_chunks(), len(cell.ids)
    start, end = (cell.find(rows[name]) for name in OD_PAIR_COLUMNS)
    n_from, n_to = (
        np.bincount(node, minlength=n_vertices)
        for node in np.divmod(np.unique(start * n_vertices + end), n_vertices)
    )
    component_size = np.bincount(cell.part_start)[cell.part_start]
    is_reversed = (
        (component_size[start] >= _MIN_REVERSED_COMPONENT_SIZE)
        & (n_to[end] > n_from[start])
        & (cell.potentials is None)
    )
    # A search from a portal covers about half its component. Other legs are local and short enough to ignore.
    hubs = np.append(np.unique(start[~is_reversed]), np.unique(end[is_reversed]))
    n_labels = component_size[hubs[cell.portals()[hubs]]].sum() / 2
    graph = (
        build_elimination_if_cheaper(cell, n_labels)
        if cell.potentials is None
        else None
    )
    for backwards in np.unique(is_reversed):
        legs = np.flatnonzero(is_reversed == backwards)
        for batch_legs, path, arc in (
            _find_paths_backward if backwards else _find_paths_forward
        )(cell, start[legs], end[legs], graph):
            if level:
                paths = trails.shortcut_paths_to_trails(
                    cell, level, path, arc, len(batch_legs)
                )
            else:
                steps = [
                    cell.ids[cell.tail[arc]],
                    cell.edge[arc],
                    cell.forward[arc],
                    cell.cost[arc],
                ]
                steps = pa.StructArray.from_arrays(
                    steps, ["node", "edge", "forward", "cost"]
                )
                paths = build_list_array(path, len(batch_legs), steps)
            yield table_to_columns(rows.take(legs[batch_legs])) | {
                "trail" if level else "steps": paths
            }


def _find_paths_forward(
    cell: Cell, start: np.ndarray, end: np.ndarray, graph: Elimination | None
) -> Iterator[_Paths]:
    """Yield batches of legs with the path index of each arc and the arcs in traversal order."""
    remaining = (
        (yield from trace_sweep_paths(cell, graph, start, end, _LEGS_PER_BATCH))
        if graph
        else np.arange(len(start))
    )
    if len(remaining):
        for legs, path, arc in _search_paths(cell, start[remaining], end[remaining]):
            yield remaining[legs], path, arc


def _search_paths(cell: Cell, start: np.ndarray, end: np.ndarray) -> Iterator[_Paths]:
    # Landmarks direct a search towards a single goal, so with them only identical legs can share a search.
    search_key = start if cell.potentials is None else start * len(cell.ids) + end
    _, first_leg, search = np.unique(search_key, return_index=True, return_inverse=True)
    batch = SearchBatch.at(
        cell, np.append(search, search[first_leg]), np.append(end, start[first_leg])
    )
    batch.every_goal, batch.aim = True, (
        None if cell.potentials is None else cell.potentials[end[first_leg]]
    )
    for waves in batch.spread(
        cell, len(end) + np.arange(len(first_leg)), np.arange(len(end))
    ):
        yield from iter_path_batches(waves.reached_goals(), waves.walk, _LEGS_PER_BATCH)


def _find_paths_backward(
    cell: Cell, start: np.ndarray, end: np.ndarray, graph: Elimination | None
) -> Iterator[_Paths]:
    """Like :func:`_find_paths_forward`, but search backwards from the end vertices."""
    original_arc = np.argsort(cell.head, kind="stable")
    for legs, path, arc in _find_paths_forward(
        cell.backwards(), end, start, graph and graph.backwards()
    ):
        order = len(path) - 1 - np.argsort(path[::-1], kind="stable")
        yield legs, path[order], original_arc[arc[order]]
