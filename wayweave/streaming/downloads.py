"""Streaming ingestion of map files from a landing directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wayweave.functions.geometry import planar_length
from wayweave.operators.changes import split_by_arrival
from wayweave.operators.lines import locate_nodes
from wayweave.operators.listings import update_node_way_index, find_ways_by_nodes
from wayweave.operators.versions import upsert_newer
from wayweave.scratch import materialize
from wayweave.session import limit_listing_parallelism, run_concurrently
from wayweave.sources.extracts import DEDUP_RANK, decode_files, report_empty_files
from wayweave.sources.files import write_files, list_files
from wayweave.sources.store import Store, Transaction
from wayweave.sources.tables import read_table
from wayweave.streaming.sink import run_available_now

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def stream_extract_files(
    spark: SparkSession, data_dir: str, output: str | None = None, n_deliveries: int = 3
) -> DataFrame:
    """Land the PBF downloads in fetch order, ingest them incrementally and return a summary row per way."""
    store = Store(spark, output)
    landing_dir = f"{store.location}/inbox"
    for batch in split_by_arrival(
        read_table(spark, data_dir, "pbf_extracts"), "fetched_at", n_deliveries
    ):
        write_files(batch, landing_dir, "pbf")
        ingest_downloads(store, landing_dir, "pbf")
    return store.read("lines").drop("geom")


def ingest_downloads(store: Store, landing_dir: str, file_format: str) -> None:
    """Ingest the map files added to ``landing_dir`` since the last call."""
    spark = store.spark
    # Downloads may keep the server's modification time, so set maxFileAge high enough that none are skipped.
    files = spark.readStream.load(
        landing_dir, "binaryFile", _FILE_SCHEMA, maxFileAge="36500d"
    )
    with limit_listing_parallelism(spark):
        run_available_now(
            files.select("path", "length"), store, partial(import_files, file_format)
        )

    # Spark's file source skips empty files, but they must be quarantined too.
    empty_files = list_files(spark, landing_dir).filter("length = 0")
    with store.transaction() as transaction:
        if "lines" not in transaction.tables:
            import_files(file_format, transaction, empty_files)
        elif not empty_files.isEmpty():
            transaction.upsert(
                "damaged_files", report_empty_files(empty_files), ["path"]
            )


def import_files(file_format: str, transaction: Transaction, files: DataFrame) -> None:
    """Upsert the elements from a batch of files and rebuild the line geometries of the affected ways.

    A node-to-way index identifies which previously ingested ways are affected.
    """
    # Coalesce and materialize, or every scan of the file source would launch a task per few files, however small.
    files = materialize(
        files.coalesce(transaction.spark.sparkContext.defaultParallelism)
    )
    extracts = decode_files(files, file_format)
    new_nodes, new_ways, _ = run_concurrently(
        transaction.spark,
        lambda: upsert_newer(
            transaction, "map_nodes", extracts.nodes, ["id"], DEDUP_RANK
        ),
        lambda: upsert_newer(
            transaction, "map_ways", extracts.ways, ["id"], DEDUP_RANK
        ),
        lambda: transaction.upsert("damaged_files", extracts.damaged, ["path"]),
    )
    ways = transaction.read("map_ways").selectExpr(
        "id AS osm_id", "file_id", "version", "nodes"
    )
    new_ways = new_ways.selectExpr("id AS osm_id", "nodes")
    update_node_way_index(transaction, "listings", new_ways, replaced=new_ways)
    ways_with_new_nodes = find_ways_by_nodes(
        transaction, "listings", new_nodes.select("id")
    )
    affected_ways = ways.join(
        ways_with_new_nodes.union(new_ways.select("osm_id")), "osm_id", "left_semi"
    )
    lines = (
        locate_nodes(affected_ways, transaction.read("map_nodes"))
        .withColumn("length", planar_length())
        .selectExpr(
            "osm_id AS id",
            "file_id",
            "version",
            "size(nodes) - size(located) AS n_unknown",
            "IF(size(geom) > 1, size(geom), NULL) AS n_points",
            "length",
            "IF(size(geom) > 1, geom, NULL) AS geom",
        )
    )
    transaction.upsert("lines", lines, ["id"])
