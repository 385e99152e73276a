"""Helpers for converting between NumPy results and Spark's Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wayweave.llm.texts import BATCH_BYTES, TextBatch, iter_text_batches

# Result columns keyed by name. Omitted schema columns are filled with nulls.
Columns = Mapping[str, Any]

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch and return the batches it produces as a DataFrame."""
    return map_partitions(
        df,
        lambda batches: (columns for batch in batches for columns in func(batch)),
        schema,
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like :func:`map_batches`, for a function that keeps state across the batches of a partition."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield to_record_batch(columns, arrow_schema)
        release_unused_memory()

    return df.mapInArrow(process_partition, schema)


def with_text_columns(
    docs_df: DataFrame,
    func: Callable[[TextBatch], Iterable[Columns]],
    schema: str,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the ``schema`` columns computed by ``func``, one row per text. Only ``text`` is sent to Python workers."""
    arrow_schema = ddl_to_arrow_schema(schema)

    @F.arrow_udf(StructType.fromDDL(schema))
    def compute_text_columns(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for _, texts in iter_text_batches(column, max_bytes):
                yield from (
                    to_record_batch(result, arrow_schema).to_struct_array()
                    for result in func(texts)
                )
        release_unused_memory()

    result_struct = compute_text_columns(F.col("text").cast("string"))
    return docs_df.withColumns(
        {name: result_struct[name] for name in arrow_schema.names}
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at the amount of text a worker processes at once, unless the session already sets a limit.

    Both the JVM and the Python workers retain the memory allocated for their largest batch. This accumulates
    when executors run many different operators in sequence.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        # Leave headroom, since a batch includes the row that exceeds the limit.
        spark.conf.set(_MAX_BATCH_BYTES_KEY, BATCH_BYTES * 3 // 4)


def release_unused_memory() -> None:
    """Return freed memory to the OS, since this worker may sit idle while workers for other operators need it."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    n_rows = len(next(iter(columns.values())))
    arrays = [
        (
            _to_arrow_array(columns[field.name], field.type)
            if field.name in columns
            else pa.nulls(n_rows, field.type)
        )
        for field in schema
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def iter_row_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as tuples of Python values, for functions with expensive per-row processing."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from zip(*batch.slice(start, 256).to_pydict().values())


def rows_to_columns(rows: Iterable[tuple], *names: str) -> Columns:
    """Transpose row tuples into named columns; the inverse of :func:`iter_row_tuples`."""
    return dict(zip(names, [*zip(*rows)] or [()] * len(names), strict=True))


def to_list_array(offsets: np.ndarray, values: Any) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.LargeBinaryArray:
    """Pack each group of values as raw bytes, which Spark transfers much faster than numeric arrays."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
    if isinstance(values, pa.Array):
        return values.cast(data_type)
    if isinstance(values, np.ndarray) and values.dtype.names:
        return pa.StructArray.from_arrays(
            [_to_arrow_array(values[field.name], field.type) for field in data_type],
            fields=data_type,
        )
    return pa.array(
        np.ascontiguousarray(values) if isinstance(values, np.ndarray) else values,
        data_type,
    )
