"""Exact deduplication by deterministic block naming (based on Karp, Miller and Rosenberg 1972).

Texts are split into fixed-size blocks, which are sorted to assign each distinct block an integer id
(``name``). Pairs of adjacent ids in a text form the blocks of the next level, until the text is reduced
to one content id (``identity``). Blocks are compared byte by byte, so content ids, unlike hashes,
cannot collide. The texts are shuffled once; later levels shuffle only ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayweave.llm.arrays import lengths_to_group_ids, ranges
from wayweave.llm.batches import Columns, to_binary_array, map_batches, map_partitions
from wayweave.llm.documents import (
    KEY_TYPE,
    doc_id_from_key,
    select_keyed_texts,
    keep_representatives,
    join_annotations,
)
from wayweave.llm.texts import iter_text_batches
from wayweave.operators.skew import salted_join
from wayweave.scratch import materialize, materialize_and_count, release

BLOCK_BYTES = 2048

# Block index ``place`` among the ``n_places`` blocks of ``doc`` at this level, representing ``n_rows`` identical rows.
_BLOCK_POSITION_SCHEMA = f"doc {KEY_TYPE}, place int, n_places int, n_rows bigint"


def mark_exact_duplicates(
    docs_df: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add ``keep_id`` (the largest id with the same text), ``group_size`` (the group's row count) and ``kept``.

    Null and empty texts form one group. ``keep_id`` is null only if no row in the group has an id.
    All rows with the kept row's id and text are marked as kept; :func:`drop_exact_duplicates` keeps only one.
    """
    groups_df = _groups(docs_df, block_bytes)
    keep_id = doc_id_from_key("keeper").alias("keep_id")
    return join_annotations(
        docs_df,
        groups_df.select("doc", keep_id, "group_size", F.expr("doc = keeper AS kept")),
    )


def drop_exact_duplicates(
    docs_df: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the largest id in each group."""
    return keep_representatives(docs_df, _groups(docs_df, block_bytes))


def compute_content_ids(
    docs_df: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc, identity, n_rows`` for each document. Content ids are equal if and only if the texts are."""
    blocks_df = map_batches(
        select_keyed_texts(docs_df),
        partial(_split_into_blocks, block_bytes=block_bytes),
        f"{_BLOCK_POSITION_SCHEMA}, block binary",
    )
    level_dfs = []
    while True:
        block_ids_df, n_unfinished = materialize_and_count(
            _assign_local_block_ids(blocks_df, len(level_dfs)), where="n_places > 1"
        )
        level_dfs.append(block_ids_df)
        if not n_unfinished:
            break
        blocks_df = _merge_adjacent_blocks(
            _reconcile_block_ids(block_ids_df).filter("n_places > 1")
        )
    finished_df = _reconcile_block_ids(reduce(DataFrame.union, level_dfs)).filter(
        "n_places = 1"
    )
    result_df = materialize(
        finished_df.groupBy("doc").agg(
            F.min("name").alias("identity"), F.sum("n_rows").alias("n_rows")
        )
    )
    release(*level_dfs)
    return result_df


def _groups(docs_df: DataFrame, block_bytes: int) -> DataFrame:
    """Return ``doc, n_rows`` for each document, with its duplicate group's ``keeper`` and ``group_size``."""
    content_ids_df = compute_content_ids(docs_df, block_bytes)
    group_stats_df = content_ids_df.groupBy("identity").agg(
        F.max("doc").alias("keeper"), F.sum("n_rows").alias("group_size")
    )
    return salted_join(
        content_ids_df,
        materialize(group_stats_df.filter("group_size > 1")),
        "identity",
        "doc",
        "left",
    ).selectExpr(
        "doc",
        "n_rows",
        "coalesce(keeper, doc) AS keeper",
        "coalesce(group_size, 1L) AS group_size",
    )


def _split_into_blocks(batch: pa.RecordBatch, block_bytes: int) -> Iterator[Columns]:
    for rows, texts in iter_text_batches(batch["text"]):
        n_blocks = np.maximum(-(-np.diff(texts.offsets) // block_bytes), 1)
        doc_idx = lengths_to_group_ids(n_blocks)
        block_idx = ranges(0, n_blocks)
        yield {
            "doc": batch["doc"][rows].take(doc_idx),
            "place": block_idx,
            "n_places": n_blocks[doc_idx],
            "n_rows": np.ones_like(doc_idx),
            "block": to_binary_array(
                np.append(
                    texts.offsets[doc_idx] + block_idx * block_bytes, len(texts.data)
                ),
                texts.data,
            ),
        }


def _assign_local_block_ids(blocks_df: DataFrame, level: int) -> DataFrame:
    """Replace each block with an id that is unique to its content and partition.

    To avoid skew, rows are range-partitioned by a short digest and the block position, never by content
    alone, so copies of a frequent block spread across tasks. Boundary blocks, which may also occur in an
    adjacent partition, are emitted again in rows containing only ``name`` and ``block``.
    """

    def assign_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        last_id, boundaries = level << 57 | TaskContext.get().partitionId() << 33, None
        for batch in batches:
            blocks, digests = batch["block"], batch["digest"]
            continues_run = (
                boundaries is not None and boundaries["block"][-1] == blocks[0]
            )
            is_new = np.append(
                not continues_run,
                pc.not_equal(blocks[1:], blocks[:-1]).to_numpy(zero_copy_only=False),
            )
            block_ids = last_id + np.cumsum(is_new)
            yield {
                column: batch[column]
                for column in ("doc", "place", "n_places", "n_rows")
            } | {"name": block_ids}

            last_id = int(block_ids[-1])
            boundary_digests = [
                (digests if boundaries is None else boundaries["digest"])[0].as_py(),
                digests[-1].as_py(),
            ]
            new_boundaries = pa.table(
                {"digest": digests, "name": block_ids, "block": blocks}
            )
            new_boundaries = new_boundaries.filter(
                is_new & np.isin(digests.to_numpy(), boundary_digests)
            )
            prev_boundaries = (
                []
                if boundaries is None
                else [
                    boundaries.filter(
                        np.isin(boundaries["digest"].to_numpy(), boundary_digests)
                    )
                ]
            )
            boundaries = pa.concat_tables([*prev_boundaries, new_boundaries])
        if boundaries is not None:
            yield {
                column: boundaries[column].combine_chunks()
                for column in ("name", "block")
            }

    partitioned_df = blocks_df.withColumn(
        "digest", F.xxhash64("block")
    ).repartitionByRange("digest", "doc", "place")
    return map_partitions(
        partitioned_df.sortWithinPartitions("digest", "block"),
        assign_ids,
        f"{_BLOCK_POSITION_SCHEMA}, name bigint, block binary",
    )


def _reconcile_block_ids(block_ids_df: DataFrame) -> DataFrame:
    """Return each block position with the lowest id that any partition assigned to the same block."""
    boundaries_df = block_ids_df.filter("block IS NOT NULL")
    id_mapping_df = boundaries_df.selectExpr(
        "name", "min(name) OVER (PARTITION BY name >> 57, block) AS agreed"
    )
    # Each partition has only two boundaries, so the mapping is small enough to broadcast.
    remapped_df = block_ids_df.filter("block IS NULL").join(
        F.broadcast(id_mapping_df.filter("name != agreed")), "name", "left"
    )
    return remapped_df.selectExpr(
        "doc", "place", "n_places", "n_rows", "coalesce(agreed, name) AS name"
    )


def _merge_adjacent_blocks(block_ids_df: DataFrame) -> DataFrame:
    """Pair adjacent block ids into the next level's blocks. A trailing unpaired id forms its own block."""
    left, right = (
        f"max(name) FILTER (WHERE place % 2 = {parity})" for parity in (0, 1)
    )
    return block_ids_df.groupBy(
        "doc", F.expr("place >> 1 AS place"), F.expr("(n_places + 1) >> 1 AS n_places")
    ).agg(
        F.expr("sum(n_rows) FILTER (WHERE place % 2 = 0) AS n_rows"),
        F.expr(f"binary(concat_ws(' ', {left}, {right})) AS block"),
    )
