"""Document keys, which allow annotations to be shuffled without the document text.

A *key* is a document's id plus a hash of its text. It is never null, distinguishes different
texts with the same id, and is deterministic across task retries.
"""

from __future__ import annotations

import uuid
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayweave.llm.buckets import to_structured_array
from wayweave.scratch import materialize

KEY_TYPE = "struct<id: bigint, variant: bigint>"
KEY_DTYPE = np.dtype([("id", "<i8"), ("variant", "<i8")])

_NULL_ID_SENTINEL = -(2**63)
_BLOOM_FILTER_WORDS = 1 << 20


def document_key() -> Column:
    return F.struct(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID_SENTINEL)).alias(
            "id"
        ),
        F.xxhash64(text_or_empty()).alias("variant"),
    )


def doc_id_from_key(key_col: str) -> Column:
    """Extract ``doc_id`` from a document key column."""
    return F.nullif(F.col(key_col)["id"], F.lit(_NULL_ID_SENTINEL))


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc`` (the document key) and ``text`` for each row."""
    return docs_df.select(document_key().alias("doc"), text_or_empty().alias("text"))


def keys_to_numpy(keys: pa.StructArray) -> np.ndarray:
    return to_structured_array(
        KEY_DTYPE, **{name: keys.field(name).to_numpy() for name in KEY_DTYPE.names}
    )


def join_annotations(
    docs_df: DataFrame, annotations_df: DataFrame, key: Column | None = None
) -> DataFrame:
    """Left-join ``annotations_df`` onto the documents. Its first column must be a unique join key and is not added."""
    key_col = _temp_column_name()
    annotation_cols = annotations_df.columns[1:]
    keyed_df = docs_df.withColumn(key_col, document_key() if key is None else key).drop(
        *annotation_cols
    )
    return keyed_df.join(
        annotations_df.toDF(key_col, *annotation_cols), key_col, "left"
    ).drop(key_col)


def keep_representatives(docs_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Keep one row for each document that is its own ``keeper`` in ``groups_df`` (``doc, keeper, n_rows``).

    Only the texts of documents that are dropped or have duplicate rows need to be shuffled.
    """
    key_col = _temp_column_name()
    duplicates_df = materialize(
        groups_df.filter("doc != keeper OR n_rows > 1").selectExpr(
            "doc", "doc != keeper AS goes"
        )
    )
    candidates_df, unmatched_df = split_by_bloom_filter(
        docs_df, document_key(), duplicates_df
    )
    deduplicated_df = candidates_df.withColumn(key_col, document_key()).dropDuplicates(
        [key_col]
    )
    retained_df = deduplicated_df.join(
        duplicates_df.filter("goes").select(F.col("doc").alias(key_col)),
        key_col,
        "left_anti",
    )
    return unmatched_df.union(retained_df.drop(key_col))


def split_by_bloom_filter(
    docs_df: DataFrame, key: Column, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows, without shuffling them, into those whose key may match a ``doc`` in ``keys_df`` and the rest.

    Only the former need to be joined. The Bloom filter has a bounded size, so it saturates at tens of
    millions of keys. That raises the false positive rate but does not affect correctness.
    """

    def hash_to_word_and_mask(value: Column) -> tuple[Column, Column]:
        digest = F.xxhash64(value)
        bit_positions = (
            F.shiftright(digest, shift).bitwiseAND(63).cast("int")
            for shift in (40, 46, 52)
        )
        bits = (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
            for position in bit_positions
        )
        return digest.bitwiseAND(_BLOOM_FILTER_WORDS - 1), reduce(
            Column.bitwiseOR, bits
        )

    word_col = _temp_column_name()
    bits_col = _temp_column_name()
    word_idx, mask = hash_to_word_and_mask(F.col("doc"))
    bloom_df = keys_df.groupBy(word_idx.alias(word_col)).agg(
        F.bit_or(mask).alias(bits_col)
    )
    word_idx, mask = hash_to_word_and_mask(key)
    might_contain = (F.col(word_col) == word_idx) & (
        F.col(bits_col).bitwiseOR(mask) == F.col(bits_col)
    )
    return docs_df.join(
        F.broadcast(bloom_df), might_contain, "left_semi"
    ), docs_df.join(F.broadcast(bloom_df), might_contain, "left_anti")


def _temp_column_name() -> str:
    return f"key_{uuid.uuid4().hex}"
