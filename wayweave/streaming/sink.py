"""Streaming sink that applies each micro-batch to a store exactly once.

Edits and requests can arrive arbitrarily late, so no watermark could evict state safely. Deduplication state
is kept in Spark's state store. State that downstream consumers need to read is kept in the stored tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from wayweave.operators.changes import split_by_arrival
from wayweave.scratch import scratch_scope
from wayweave.sources.store import Store, Transaction
from wayweave.sources.tables import SCHEMAS, read_table

BatchHandler = Callable[[Transaction, DataFrame], None]

_LAST_BATCH_KEY = "last_batch"


def run_available_now(
    stream_df: DataFrame, store: Store, handler: BatchHandler
) -> None:
    """Start the stream or resume it from its checkpoint, process all available data, and stop."""
    query = (
        stream_df.writeStream.foreachBatch(make_idempotent_handler(store, handler))
        .option("checkpointLocation", f"{store.location}/_stream")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def make_idempotent_handler(
    store: Store, handler: BatchHandler
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` function that commits the batch ID with its writes and skips committed batches.

    Each batch's intermediate tables are released when the batch ends.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.snapshot().marks.get(_LAST_BATCH_KEY, -1):
            with scratch_scope(), store.transaction() as transaction:
                handler(transaction, batch_df)
                transaction.marks[_LAST_BATCH_KEY] = batch_id
        else:
            # Spark stopped between the store's commit and its own. Consume the batch anyway to update the state store.
            batch_df.write.format("noop").mode("append").save()

    return process_batch


def consume_feed(
    store: Store,
    input_dir: str,
    table: str,
    handler: BatchHandler,
    once_per: str | None = None,
) -> None:
    """Process the Parquet files of a feed that have landed in ``input_dir`` since the last call.

    If ``once_per`` is set, deduplicate on that column, keeping the first row per key. Spark's state store retains
    the keys across restarts. ``handler`` must then consume the entire batch, and should evaluate it only once.
    """
    stream_df = store.spark.readStream.schema(SCHEMAS[table]).parquet(input_dir)
    run_available_now(
        stream_df.dropDuplicates([once_per]) if once_per else stream_df, store, handler
    )


def replay_feed(
    store: Store,
    data_dir: str,
    table: str,
    handler: BatchHandler,
    num_batches: int,
    once_per: str | None = None,
) -> None:
    """Replay a recorded feed in arrival order, restarting the stream for each batch."""
    input_dir = f"{store.location}/inbox"
    for batch_df in split_by_arrival(
        read_table(store.spark, data_dir, table), "received_at", num_batches
    ):
        batch_df.write.mode("append").parquet(input_dir)
        consume_feed(store, input_dir, table, handler, once_per)
