"""Hash-partitioned tables for lookups by id.

Rows are partitioned into *shards* by a hash of the id. A lookup filters on the shards of its ids, so Spark reads
one partition for a single id and scans the full table only when the ids span every shard. The shard count is
encoded in the partition column name.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayweave.scratch import materialize_and_aggregate
from wayweave.session import compute_task_count

# A single-column DataFrame or an iterable of integers.
Ids = DataFrame | Iterable[int]

_SHARD_COLUMN_PREFIX = "shard_of_"
_ROWS_PER_SHARD = 1_000_000
# Spark automatically broadcasts up to this many ids.
_FEW_IDS = 100_000
# Bloom filter sizing: ids per 64-bit word, and a word limit that keeps the filter safe to broadcast.
_IDS_PER_WORD, _MAX_WORDS = 8, 2_000_000


def shard_column_name(spark: SparkSession, n_rows: int) -> str:
    """Return the partition column name for a table of roughly ``n_rows`` rows."""
    return f"{_SHARD_COLUMN_PREFIX}{compute_task_count(spark, n_rows, _ROWS_PER_SHARD)}"


def repartition_by_shard(rows: DataFrame, key: str, shard_col: str) -> DataFrame:
    """Add ``shard_col``, then rebalance and sort the rows so they are written as a few sorted files."""
    return (
        rows.withColumn(shard_col, _shard_expr(key, shard_col))
        .hint("rebalance", shard_col)
        .sortWithinPartitions(shard_col, key)
    )


def fetch_by_ids(table: DataFrame, key: str, ids: Ids) -> DataFrame:
    """Return the rows of a sharded table whose ``key`` is in ``ids``. Null and duplicate ids are ignored."""
    (shard_col,) = (
        name for name in table.columns if name.startswith(_SHARD_COLUMN_PREFIX)
    )
    lookup_ids = build_id_table(table.sparkSession, ids, key).withColumn(
        shard_col, _shard_expr(key, shard_col)
    )
    lookup_ids, (n_ids, *shards) = materialize_and_aggregate(
        lookup_ids, f"array(count(*)) || collect_set(bigint({shard_col}))"
    )
    rows = table.filter(F.col(shard_col).isin(shards))
    if n_ids > _FEW_IDS:
        rows = prefilter_by_ids(rows, key, lookup_ids, n_ids)
    # Spark would push a semi join below the Bloom filter. The ids are distinct, so an inner join is equivalent.
    return rows.join(lookup_ids.select(key), key).drop(shard_col)


def prefilter_by_ids(
    rows: DataFrame, key: str, lookup_ids: DataFrame, n_ids: int
) -> DataFrame:
    """Apply a Bloom filter of ``lookup_ids`` to ``key`` to avoid a full-table shuffle. False positives may remain."""
    word_index_expr = f"pmod(xxhash64({key}, 0), {min(n_ids // _IDS_PER_WORD + 1, _MAX_WORDS)}) AS _word"
    bitmask_expr = " | ".join(
        f"shiftleft(1L, hash({key}, {salt}) & 63)" for salt in range(3)
    )
    bloom_filter = (
        lookup_ids.selectExpr(key, word_index_expr)
        .groupBy("_word")
        .agg(F.expr(f"bit_or({bitmask_expr}) AS _bits"))
    )
    probed = rows.selectExpr("*", word_index_expr).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    return probed.filter(f"(({bitmask_expr}) & ~_bits) = 0").select(rows.columns)


def build_id_table(spark: SparkSession, ids: Ids, name: str) -> DataFrame:
    """Return the distinct non-null ids as a DataFrame with the single column ``name``."""
    if not isinstance(ids, DataFrame):
        ids = spark.createDataFrame(pa.table({name: pa.array(ids, pa.int64())}))
    return ids.toDF(name).selectExpr(f"bigint({name}) AS {name}").dropna().distinct()


def _shard_expr(key: str, shard_col: str) -> Column:
    return F.expr(
        f"int(pmod(xxhash64({key}), {shard_col.removeprefix(_SHARD_COLUMN_PREFIX)}))"
    )
