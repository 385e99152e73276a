"""A stored inverted index from each node to the ways that reference it.

A way's geometry changes when one of its nodes is moved, added or deleted. The index finds those ways by node id,
without scanning their node lists. It includes nodes missing from the map, since they may be added later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wayweave.sources.shards import (
    Ids,
    fetch_by_ids,
    shard_column_name,
    repartition_by_shard,
)
from wayweave.sources.store import Snapshot, Transaction

# Typical number of nodes per way. Only used to size the shards.
_NODES_PER_WAY = 10


def listings(ways: DataFrame, *keep_columns: str) -> DataFrame:
    """Return ``keep_columns`` and ``osm_id, node`` for each distinct node in each way's ``nodes`` list."""
    return ways.selectExpr(
        *keep_columns, "osm_id", "explode(array_distinct(nodes)) AS node"
    )


def update_node_way_index(
    transaction: Transaction,
    table: str,
    ways: DataFrame,
    replaced: DataFrame | None = None,
) -> None:
    """Index stored ways (``osm_id, nodes``), after deleting the entries for each ``osm_id`` in ``replaced``."""
    is_new = table not in transaction.tables
    estimated_rows = _NODES_PER_WAY * ways.count() if is_new else 0
    shard_column = (
        shard_column_name(transaction.spark, estimated_rows)
        if is_new
        else transaction.tables[table]["partition_by"]
    )
    transaction.exchange(
        table,
        repartition_by_shard(listings(ways), "node", shard_column),
        ["osm_id"],
        replaced,
        shard_column,
    )


def find_ways_by_nodes(snapshot: Snapshot, table: str, node_ids: Ids) -> DataFrame:
    """Return the distinct ``osm_id`` values of indexed ways that reference any of the given nodes."""
    return (
        fetch_by_ids(snapshot.read(table), "node", node_ids).select("osm_id").distinct()
    )
