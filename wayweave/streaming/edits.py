"""Streaming jobs for node and way edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayweave.functions.geometry import UNITS_PER_DEGREE
from wayweave.functions.tags import is_routable
from wayweave.operators.changes import CHANGE_RANK, WAYS
from wayweave.operators.roads import road_attributes
from wayweave.operators.versions import get_latest_records, upsert_newer
from wayweave.scratch import materialize_and_aggregate
from wayweave.session import run_concurrently
from wayweave.sources.store import Store, Transaction
from wayweave.streaming.sink import replay_feed

_ROAD_COLUMNS = ("name", "one_way", "maxspeed_forward", "maxspeed_backward")

_EDIT_KEY = ["id", "version"]
_EARLIEST_CHANGE_RANK = "~change_id"
_MICROS_PER_HOUR = 3_600_000_000


def stream_staged_ways(
    spark: SparkSession, data_dir: str, output: str | None = None, n_deliveries: int = 3
) -> DataFrame:
    """Stream way edits and maintain the latest status and cleaned road attributes of each edited way."""
    store = Store(spark, output)
    replay_feed(store, data_dir, "way_changes", upsert_staged_ways, n_deliveries)
    return store.read("staged_ways").drop("change_id")


def stream_edit_activity(
    spark: SparkSession, data_dir: str, output: str | None = None, n_deliveries: int = 3
) -> DataFrame:
    """Stream node edits and count them per hour and tile to show where networks are becoming stale."""
    store = Store(spark, output)
    replay_feed(store, data_dir, "node_changes", update_edit_activity, n_deliveries)
    return store.read("edit_activity")


def upsert_staged_ways(transaction: Transaction, way_changes: DataFrame) -> None:
    """Upsert a batch of way edits into the ``staged_ways`` table."""
    tags = F.col("tags")
    status = (
        F.when(F.col("is_removed"), "deleted")
        .when(is_routable(tags), "routable")
        .otherwise("other")
    )
    attributes = road_attributes(tags)
    is_road = F.expr("status = 'routable'")
    staged = (
        WAYS.history_of_changes(way_changes)
        .withColumn("status", status)
        .withColumns(
            {name: F.when(is_road, attributes[name]) for name in _ROAD_COLUMNS}
        )
        .selectExpr("id AS osm_id", "version", "change_id", "status", *_ROAD_COLUMNS)
    )
    upsert_newer(transaction, "staged_ways", staged, ["osm_id"], CHANGE_RANK)


def update_edit_activity(transaction: Transaction, node_changes: DataFrame) -> None:
    """Store a batch of node edits, recompute the affected hourly counts and quarantine edits without a timestamp.

    Edits are deduplicated by keeping the lowest ``change_id``. If that record arrives out of order, the window
    of the record it replaces is recomputed too. Edits are partitioned by day, and the aggregation reads only the
    affected partitions.
    """
    edited_micros = "unix_micros(edited_at)"
    incoming = node_changes.selectExpr(
        *_EDIT_KEY,
        "change_id",
        f"timestamp_micros({edited_micros} - pmod({edited_micros}, {_MICROS_PER_HOUR})) AS window_start",
        f"int(floor(lon / {UNITS_PER_DEGREE})) AS tile_x",
        f"int(floor(lat / {UNITS_PER_DEGREE})) AS tile_y",
        f"unix_micros(received_at) - {edited_micros} > {_MICROS_PER_HOUR} AS is_late",
    ).withColumn(
        "day", F.expr(f"unix_micros(window_start) div {24 * _MICROS_PER_HOUR}")
    )
    existing = (
        transaction.read("edits")
        if "edits" in transaction.tables
        else incoming.limit(0)
    )
    existing_matches = existing.join(incoming, _EDIT_KEY, "left_semi")
    existing_matches = existing_matches.selectExpr(
        *_EDIT_KEY, "(change_id, window_start, day) AS rival"
    )
    candidates = get_latest_records(incoming, _EDIT_KEY, _EARLIEST_CHANGE_RANK).join(
        existing_matches, _EDIT_KEY, "left"
    )
    accepted, affected_days = materialize_and_aggregate(
        candidates.filter("rival IS NULL OR change_id < rival.change_id"),
        "concat(collect_set(day), collect_set(rival.day))",
    )
    replaced = accepted.filter("rival IS NOT NULL").select(
        *_EDIT_KEY, "rival.window_start"
    )
    accepted = accepted.drop("rival")
    transaction.exchange(
        "edits", accepted, _EDIT_KEY, delete=replaced, partition_by="day"
    )
    affected_windows = (
        accepted.select("window_start")
        .union(replaced.select("window_start"))
        .distinct()
    )
    counts = (
        transaction.read("edits")
        .filter(F.col("day").isin(affected_days))
        .join(affected_windows, "window_start", "left_semi")
        .groupBy("window_start", "tile_x", "tile_y")
        .agg(
            *map(
                F.expr,
                (
                    "count(*) AS n_edits",
                    "count(DISTINCT id) AS n_nodes",
                    "count_if(is_late) AS n_late",
                ),
            )
        )
    )
    run_concurrently(
        transaction.spark,
        lambda: transaction.upsert(
            "edit_activity", counts, ["window_start"], delete=replaced
        ),
        lambda: transaction.upsert(
            "untimed_edits",
            accepted.filter("window_start IS NULL"),
            _EDIT_KEY,
            delete=replaced,
        ),
    )
