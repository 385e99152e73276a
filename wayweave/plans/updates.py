"""Jobs that apply the change feeds to the map and to a stored road network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayweave.functions.tags import format_tags
from wayweave.operators import changes
from wayweave.operators.changes import NODES, WAYS, ElementKind
from wayweave.operators.listings import listings
from wayweave.operators.network import read_road_network, write_road_network
from wayweave.operators.noding import EDGE_KEY
from wayweave.operators.profiles import ROUTING, stage_lines
from wayweave.operators.refresh import (
    EditedMap,
    prepare_for_edits,
    refresh_road_network,
)
from wayweave.scratch import materialize
from wayweave.session import run_concurrently
from wayweave.sources.store import Store
from wayweave.sources.tables import read_map, read_table


def merge_node_changes(
    spark: SparkSession, data_dir: str, output: str | None = None, n_batches: int = 3
) -> DataFrame:
    """Write the node snapshot, merge the change feed in arrival order, and return the current nodes."""
    snapshot, feed = (
        read_table(spark, data_dir, name) for name in ("map_nodes", "node_changes")
    )
    merged = _merge_in_batches(Store(spark, output), NODES, snapshot, feed, n_batches)
    return merged.select("id", "version", "lon", "lat", "tags", "changed")


def merge_way_changes(
    spark: SparkSession, data_dir: str, output: str | None = None, n_batches: int = 3
) -> DataFrame:
    """Write the way snapshot, merge the change feed in arrival order, and return the current ways."""
    snapshot, feed = (
        read_table(spark, data_dir, name) for name in ("map_ways", "way_changes")
    )
    merged = _merge_in_batches(Store(spark, output), WAYS, snapshot, feed, n_batches)
    return merged.selectExpr(
        "id", "version", "array_join(nodes, ',') AS nodes", "tags", "changed"
    )


def update_routing_network(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the snapshot's road network, update it incrementally from both change feeds, and return its edges."""
    store = Store(spark, output)
    nodes, ways = read_map(spark, data_dir)

    def build_initial_network() -> None:
        write_road_network(store, nodes, ways)
        with store.transaction() as transaction:
            prepare_for_edits(transaction, ways)

    _, edited_map = run_concurrently(
        spark, build_initial_network, lambda: EditedMap.read(spark, data_dir)
    )
    refresh_road_network(store, edited_map)
    return read_road_network(store).edges.select(
        "gid",
        *EDGE_KEY,
        "name",
        "one_way",
        "length",
        "length_m",
        "cost_s",
        "reverse_cost_s",
    )


def ways_touched_by_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roads added, removed or modified by the change feeds, including through moved or deleted nodes."""
    edited_map = EditedMap.read(spark, data_dir)
    # Nothing is persisted, so scanning the node references once is cheaper than indexing them.
    roads = edited_map.ways.filter(
        ROUTING.accepts(edited_map.ways.tags)
    ).withColumnRenamed("id", "osm_id")
    ways_with_edited_nodes = (
        listings(roads)
        .join(edited_map.edited_nodes.selectExpr("id AS node"), "node")
        .select("osm_id")
    )
    affected_way_ids = materialize(
        edited_map.edited_ways.select("id").union(ways_with_edited_nodes).distinct()
    )

    def stage_affected_ways(nodes: DataFrame, ways: DataFrame, alias: str) -> DataFrame:
        lines = stage_lines(
            nodes,
            ways.join(affected_way_ids, "id", "left_semi"),
            [ROUTING],
            with_tags=True,
        )
        return lines.selectExpr(
            "osm_id",
            f"struct(nodes, geom AS line, sort_array(map_entries(tags)) AS tags) AS {alias}",
        )

    return (
        stage_affected_ways(*read_map(spark, data_dir), "before")
        .join(
            stage_affected_ways(edited_map.nodes, edited_map.ways, "after"),
            "osm_id",
            "full",
        )
        .filter("NOT (before <=> after)")
        .selectExpr(
            "osm_id",
            "CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed' ELSE 'altered' END AS status",
            *(
                f"before.{field} != after.{field} AS {field}_changed"
                for field in ("nodes", "line", "tags")
            ),
        )
    )


def _merge_in_batches(
    store: Store,
    kind: ElementKind,
    snapshot: DataFrame,
    feed: DataFrame,
    n_batches: int,
) -> DataFrame:
    changes.store_snapshot(store, kind, snapshot)
    for batch in changes.split_by_arrival(feed, "received_at", n_batches):
        changes.merge_changes(store, kind, batch)
    current = changes.read_current(store, kind)
    return current.withColumns(
        {"tags": format_tags(), "changed": current.change_id.isNotNull()}
    )
