"""Pack search labels into fewer rows to pass them between overlay levels.

A route leaving an urban cell reaches hundreds of portals. Labels from the same seed differ only in their
vertex, their cost and the open endpoint of their trail. A *bundle* stores them as a single row: the first
label, plus ``nodes`` and ``costs`` arrays covering all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayweave.functions.ragged import build_list_array
from wayweave.operators.graph import trails
from wayweave.operators.graph.tasks import table_to_columns
from wayweave.operators.graph.trails import GOAL, LABEL

LIST_COLUMNS = ["nodes", "costs"]

# Target number of labels that a task unpacks per batch.
_LABELS_PER_BATCH = 100_000


def group_by_seed(
    seed: np.ndarray, node: np.ndarray, cost: np.ndarray
) -> tuple[np.ndarray, dict]:
    """Group labels by seed and return the index of each group's first label, along with the list columns."""
    order = np.argsort(seed, kind="stable")
    is_first = np.diff(seed[order], prepend=-1) > 0
    group_ids = np.cumsum(is_first) - 1
    first_indices = order[is_first]
    return first_indices, {
        name: build_list_array(group_ids, len(first_indices), values[order])
        for name, values in zip(LIST_COLUMNS, (node, cost))
    }


def bundled(columns: dict) -> dict:
    """Pack labels into one bundle per ``seed``. Without that column, pass rows through with null list columns."""
    if "seed" not in columns:
        return columns | dict.fromkeys(LIST_COLUMNS, pa.nulls(len(columns["node"])))
    first_indices, list_columns = group_by_seed(
        columns["seed"], columns["node"], columns["cost"]
    )
    return table_to_columns(pa.table(columns).take(first_indices)) | list_columns


def unbundled(bundles: pa.Table, chosen: np.ndarray | slice = slice(None)) -> pa.Table:
    """Unpack bundles into one row per label. ``chosen`` selects labels by position in the flattened lists."""
    node, cost = (
        pc.list_flatten(bundles[name]).to_numpy()[chosen] for name in LIST_COLUMNS
    )
    rows = bundles.drop_columns(LIST_COLUMNS).take(
        pc.list_parent_indices(bundles["nodes"]).to_numpy()[chosen]
    )
    trail = trails.replace_trail_endpoint(
        rows["trail"], node, backwards=rows["role"].to_numpy() == GOAL
    )
    return pa.table(
        table_to_columns(rows) | {"node": node, "cost": cost, "trail": trail}
    )


def explode_bundles(bundles: DataFrame) -> DataFrame:
    """Explode bundles into one row per label. This is the DataFrame equivalent of :func:`unbundled`."""
    trail_sql = f"""transform(trail, (leg, i) -> struct(
        leg.level AS level,
        leg.cell AS cell,
        IF(role = {GOAL} AND i = 0, node, leg.from_node) AS from_node,
        IF(role = {LABEL} AND i = size(trail) - 1, node, leg.to_node) AS to_node))"""
    labels = bundles.selectExpr(
        "* EXCEPT (node, cost, nodes, costs)",
        "inline(arrays_zip(nodes, costs)) AS (node, cost)",
    )
    return labels.withColumn("trail", F.expr(trail_sql))


def iter_bundle_batches(
    bundles: pa.Table, mask: np.ndarray, n_new_labels: int = 0
) -> Iterator[pa.Table]:
    """Yield the bundles selected by ``mask`` in batches, never splitting a search across batches.

    ``bundles`` must be sorted by ``search``. Batch sizing reserves ``n_new_labels`` extra labels per search.
    """
    chosen = np.flatnonzero(mask)
    if len(chosen):
        _, search_starts = np.unique(
            bundles["search"].to_numpy()[chosen], return_index=True
        )
        n_labels = (
            np.add.reduceat(
                pc.list_value_length(bundles["nodes"]).to_numpy()[chosen], search_starts
            )
            + n_new_labels
        )
        for row_indices in np.split(
            chosen,
            search_starts[1:][np.diff(np.cumsum(n_labels) // _LABELS_PER_BATCH) > 0],
        ):
            batch_slice = slice(row_indices[0], row_indices[-1] + 1)
            yield bundles[batch_slice].filter(mask[batch_slice])
