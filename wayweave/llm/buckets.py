"""Group small fixed-width records (e.g. one per shingle) at a fraction of the cost of one row per record.

Each task packs its records into one binary value per hash bucket. Spark shuffles those values and
passes each bucket to NumPy. The bucket count scales with the data, so bucket size stays bounded;
callers are responsible for preventing skew from hot keys.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayweave.llm.arrays import mix64, lengths_to_offsets, runs
from wayweave.llm.batches import (
    Columns,
    ddl_to_arrow_schema,
    to_binary_array,
    to_record_batch,
)
from wayweave.session import get_shuffle_partitions, compute_task_count

PACKED_SCHEMA = "bucket int, records binary"

_RECORDS_PER_BUCKET = 500_000


def bucket_count(spark: SparkSession, n_records: float) -> int:
    return max(
        compute_task_count(spark, int(n_records), _RECORDS_PER_BUCKET),
        get_shuffle_partitions(spark),
    )


def to_structured_array(layout: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array from field values. The first field must be an array."""
    records = np.empty(len(next(iter(fields.values()))), dtype=layout)
    for name in layout.names:
        records[name] = fields[name]
    return records


def pack_records(records: np.ndarray, keys: np.ndarray, n_buckets: int) -> Columns:
    """Pack records into :data:`PACKED_SCHEMA` rows, hashing equal keys to the same bucket."""
    bucket_ids = (mix64(keys) % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    starts, lengths = runs(bucket_ids[order])
    return {
        "bucket": bucket_ids[order[starts]],
        "records": to_binary_array(lengths_to_offsets(lengths), records.take(order)),
    }


def map_packed_buckets(
    df: DataFrame,
    layout: np.dtype,
    func: Callable[[np.ndarray], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to all records of each bucket. Its result must not depend on record order."""

    def unpack_and_apply(batches: Iterator[pa.RecordBatch]) -> Iterable[Columns]:
        data = b"".join(
            value for batch in batches for value in batch["records"].to_pylist()
        )
        return func(np.frombuffer(data, dtype=layout))

    return _apply_per_bucket(df, unpack_and_apply, schema)


def map_hash_buckets(
    df: DataFrame,
    key: str,
    n_rows: int,
    func: Callable[[pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each hash bucket of unpacked rows. A bucket holds many complete ``key`` groups."""
    bucket_id = F.pmod(
        F.xxhash64(key), F.lit(bucket_count(df.sparkSession, n_rows))
    ).cast("int")
    return _apply_per_bucket(
        df.withColumn("bucket", bucket_id),
        lambda batches: func(pa.Table.from_batches(batches)),
        schema,
    )


def map_numbered_buckets(
    df: DataFrame, func: Callable[[pa.Table], Iterable[Columns]], schema: str
) -> DataFrame:
    """Group unpacked rows by their existing ``bucket`` column and apply ``func`` to each group."""
    return _apply_per_bucket(
        df, lambda batches: func(pa.Table.from_batches(batches)), schema
    )


def _apply_per_bucket(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield to_record_batch(columns, arrow_schema)

    partitioned_df = df.repartitionById(
        get_shuffle_partitions(df.sparkSession), "bucket"
    )
    return partitioned_df.groupBy("bucket").applyInArrow(process_bucket, schema)
