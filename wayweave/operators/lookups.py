"""Look up the vertices and edges of stored networks by node, way or edge id.

Lookups use four sharded tables: vertices by id, edges by way, and two narrow indexes that map node ids and
edge ids to ways. These tables belong to their network, so rebuilding the network drops them.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayweave.operators.listings import listings
from wayweave.operators.network import (
    get_edge_column_names,
    read_network,
    read_network_table,
    replace_network_table,
)
from wayweave.operators.noding import WAY_KEY
from wayweave.scratch import materialize
from wayweave.session import run_concurrently
from wayweave.sources.shards import (
    Ids,
    fetch_by_ids,
    shard_column_name,
    repartition_by_shard,
)
from wayweave.sources.store import Store

_INDEX_KEYS = {
    "vertices_by_id": "id",
    "edges_by_way": "osm_id",
    "ways_by_node": "node",
    "ways_by_edge": "edge",
}


def index_network_ids(store: Store, *names: str) -> None:
    """Build the indexes for :class:`NetworkLookup`. Networks indexed together must be all general or all road."""
    network = read_network(store, *names)
    id_column, source_column, target_column = get_edge_column_names(network.edges)
    endpoints = network.edges.selectExpr(
        *WAY_KEY, f"explode(array({source_column}, {target_column})) AS node", "false"
    )
    way_nodes = listings(network.ways, "network").withColumn("listed", F.lit(True))
    index_tables = {
        "vertices_by_id": network.vertices,
        "edges_by_way": network.edges,
        "ways_by_node": way_nodes.union(endpoints)
        .groupBy(*WAY_KEY, "node")
        .agg(F.expr("bool_or(listed) AS listed")),
        "ways_by_edge": network.edges.selectExpr(*WAY_KEY, f"{id_column} AS edge"),
    }
    shard_column = shard_column_name(store.spark, network.edges.count())
    with store.transaction() as transaction:

        def write_index(table: str) -> None:
            replace_network_table(
                transaction,
                names,
                table,
                repartition_by_shard(
                    index_tables[table], _INDEX_KEYS[table], shard_column
                ),
                shard_column,
            )

        run_concurrently(
            store.spark, *(partial(write_index, table) for table in index_tables)
        )


class NetworkLookup:
    """Fetch full rows, with geometry and tags, from networks that were indexed together. Unknown ids return no rows."""

    def __init__(self, store: Store, *names: str):
        self._snapshot = store.snapshot()
        self._names = names

    def vertices(self, node_ids: Ids) -> DataFrame:
        return self._fetch("vertices_by_id", node_ids)

    def edges_of_ways(self, way_ids: Ids) -> DataFrame:
        return self._fetch("edges_by_way", way_ids)

    def edges(self, edge_ids: Ids) -> DataFrame:
        """Return edges by ``id``, or by ``gid`` for a road network."""
        candidate_edges = self._through_ways("ways_by_edge", edge_ids)
        return candidate_edges.filter(
            f"edge = {get_edge_column_names(candidate_edges)[0]}"
        ).drop("edge")

    def edges_at_nodes(self, node_ids: Ids) -> DataFrame:
        """Return the edges incident to each ``node``, plus all edges of ways that reference it (flagged ``listed``)."""
        candidate_edges = self._through_ways("ways_by_node", node_ids)
        _, source_column, target_column = get_edge_column_names(candidate_edges)
        return candidate_edges.filter(
            f"listed OR node IN ({source_column}, {target_column})"
        )

    def _through_ways(self, table: str, ids: Ids) -> DataFrame:
        index_matches = materialize(self._fetch(table, ids))
        return index_matches.join(
            self.edges_of_ways(index_matches.select("osm_id")), WAY_KEY
        )

    def _fetch(self, table: str, ids: Ids) -> DataFrame:
        return fetch_by_ids(
            read_network_table(self._snapshot, self._names, table),
            _INDEX_KEYS[table],
            ids,
        )
