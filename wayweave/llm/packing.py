"""Pack documents into training sequences with shortest-pack-first histogram packing (after Krell et al. 2021).

Packing runs on the length histogram, whose size is bounded by the sequence length regardless of
corpus size. It produces *patterns*: lists of lengths, each with the number of sequences that use
it. A join then assigns the n-th piece of each length to the n-th slot of that length.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayweave.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    lengths_to_group_ids,
    ranges,
)
from wayweave.llm.batches import (
    Columns,
    ddl_to_arrow_schema,
    to_binary_array,
    rows_to_columns,
    to_list_array,
    map_batches,
    to_record_batch,
)
from wayweave.llm.documents import text_or_empty
from wayweave.llm.texts import BATCH_BYTES, iter_text_batches
from wayweave.llm.vocabulary import Vocabulary
from wayweave.operators.numbering import with_running_totals
from wayweave.scratch import materialize

# A sequence's piece lengths in order, run-length encoded as (length, repeats) pairs.
PackingPattern = tuple[tuple[int, int], ...]

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_SLOTS_SCHEMA = "length bigint, first_rank bigint, n_slots bigint, repeats bigint, first_sequence bigint, first_offset bigint"
# Larger batches contain more repeated words, which are encoded only once.
TOKENIZE_BATCH_BYTES = 32 << 20
# Target number of same-length pieces per ranking block.
_RANKED_PIECES = 256


def tokenize_and_split(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    end_id: int,
    batch_bytes: int = TOKENIZE_BATCH_BYTES,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split it into pieces of ``capacity`` tokens plus a remainder.

    Returns ``doc_id, start, length, doc_tokens`` and ``ids`` (little-endian 32-bit integers); other
    columns are dropped. A text that fits in one sequence is never split, and a null or empty text
    yields only ``end_id``. All rows are processed, including duplicates and rows with a null id.
    Lowering ``batch_bytes`` saves memory at the cost of speed and does not change the output.
    """

    def tokenize_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for batch_rows, texts in iter_text_batches(batch["text"], batch_bytes):
            chunks, chunk_offsets = vocabulary.chunks(texts)
            encoded = vocabulary.encode(chunks.dictionary)
            for rows in bounded_slices(np.diff(texts.offsets), BATCH_BYTES):
                offsets = chunk_offsets[rows.start : rows.stop + 1]
                tokens = encoded.take(chunks.indices[offsets[0] : offsets[-1]])
                token_offsets = tokens.offsets.to_numpy()[offsets - offsets[0]].astype(
                    np.int64
                )
                token_ids = np.insert(
                    tokens.flatten().to_numpy().astype("<u4"), token_offsets[1:], end_id
                )
                doc_tokens = np.diff(token_offsets) + 1
                n_pieces = -(-doc_tokens // capacity)
                doc_idx = lengths_to_group_ids(n_pieces)
                start = ranges(0, n_pieces) * capacity
                length = np.minimum(doc_tokens[doc_idx] - start, capacity)
                yield {
                    "doc_id": batch["doc_id"][batch_rows][rows].take(doc_idx),
                    "start": start,
                    "length": length,
                    "doc_tokens": doc_tokens[doc_idx],
                    "ids": to_binary_array(lengths_to_offsets(length), token_ids),
                }

    return map_batches(
        docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text")),
        tokenize_batch,
        _PIECES_SCHEMA,
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` (from 0) and ``offset`` (contiguous from 0) to the output of :func:`tokenize_and_split`.

    All columns are shuffled once, so drop ``ids`` first if only the layout is needed. The layout is
    independent of partitioning, except for ties between pieces with the same id, position and size.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    materialized = materialize(
        pieces.selectExpr(
            "length", "struct(*) AS piece", "monotonically_increasing_id() AS n"
        )
    )
    length_counts = materialized.groupBy(
        F.expr(f"IF(length BETWEEN 1 AND {capacity}, length, 0)")
    ).count()
    histogram = dict(length_counts.collect())
    if 0 in histogram:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")

    block_counts_sql = ", ".join(
        str(histogram.get(length, 0) // _RANKED_PIECES + 1)
        for length in range(capacity + 1)
    )
    order_cols = ["piece.doc_id", "piece.start", "piece.doc_tokens"]
    block_sql = f"pmod(xxhash64({', '.join(order_cols)}), least(array({block_counts_sql})[int(length)], {1 << 20}))"
    ranked = with_running_totals(
        materialized, {"rank": "1L"}, block_sql, [*order_cols, "n"], within=["length"]
    )
    # Safe to broadcast: the number of slot ranges is bounded by a function of ``capacity``.
    slots = F.broadcast(
        spark.createDataFrame(
            _build_slot_ranges(pack_shortest_first(histogram, capacity))
        )
    )
    return (
        ranked.join(slots, "length")
        .filter("rank >= first_rank AND rank < first_rank + n_slots")
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) div repeats AS sequence_id",
            "first_offset + (rank - first_rank) % repeats * length AS offset",
        )
    )


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Concatenate packed pieces into rows of ``sequence_id``, ``doc_ids``, piece ``lengths`` and ``input_ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """

    def pad_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        token_buffers = batch["ids"].to_pylist()
        n_tokens = np.array([len(buffer) // 4 for buffer in token_buffers])
        offsets = lengths_to_offsets(
            np.where(n_tokens & (n_tokens - 1), capacity, n_tokens)
        )
        input_ids = np.full(offsets[-1], pad_id, dtype=np.int32)
        input_ids[ranges(offsets[:-1], n_tokens)] = np.frombuffer(
            b"".join(token_buffers), dtype="<u4"
        )
        yield {name: batch[name] for name in batch.column_names} | {
            "input_ids": to_list_array(offsets, input_ids)
        }

    sequences = (
        pieces.groupBy("sequence_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS pieces"
            )
        )
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
            "aggregate(pieces.ids, binary(''), (head, tail) -> concat(head, tail)) AS ids",
        )
    )
    schema = "sequence_id bigint, doc_ids array<bigint>, lengths array<bigint>, input_ids array<int>"
    return map_batches(sequences, pad_batch, schema)


def pack_shortest_first(
    histogram: Mapping[int, int], capacity: int
) -> dict[PackingPattern, int]:
    """Return the number of sequences per packing pattern, given a histogram of piece lengths.

    Lengths are processed in descending order and assigned to the shortest packs. Identical packs are
    updated as one group, and each length creates at most two new groups.
    """
    pack_heap: list[tuple[int, PackingPattern, int]] = []
    for length, n_pieces in sorted(histogram.items(), reverse=True):
        while n_pieces and pack_heap and pack_heap[0][0] + length <= capacity:
            pack_length, pattern, n_packs = heapq.heappop(pack_heap)
            if n_packs > n_pieces:
                heapq.heappush(pack_heap, (pack_length, pattern, n_packs - n_pieces))
            n_packs = min(n_packs, n_pieces)
            prefix, repeats = (
                (pattern[:-1], pattern[-1][1])
                if pattern[-1][0] == length
                else (pattern, 0)
            )
            heapq.heappush(
                pack_heap,
                (pack_length + length, (*prefix, (length, repeats + 1)), n_packs),
            )
            n_pieces -= n_packs
        # Until it is full, a new pack is the only one with room, so new packs can be filled in bulk.
        n_full, remainder = divmod(n_pieces, capacity // length)
        for repeats, n_packs in ((capacity // length, n_full), (remainder, 1)):
            if repeats and n_packs:
                heapq.heappush(
                    pack_heap, (repeats * length, ((length, repeats),), n_packs)
                )
    patterns: Counter[PackingPattern] = Counter()
    for _, pattern, n_packs in sorted(pack_heap, reverse=True):
        patterns[pattern] += n_packs
    return patterns


def _build_slot_ranges(patterns: Mapping[PackingPattern, int]) -> pa.Table:
    """Build a lookup table that maps each length's 1-based rank ranges to sequences and offsets."""
    rows = []
    assigned_counts = Counter()
    first_sequence = 0
    for pattern, n_packs in patterns.items():
        offset = 0
        for length, repeats in pattern:
            rows.append(
                (
                    length,
                    assigned_counts[length] + 1,
                    n_packs * repeats,
                    repeats,
                    first_sequence,
                    offset,
                )
            )
            assigned_counts[length] += n_packs * repeats
            offset += length * repeats
        first_sequence += n_packs
    schema = ddl_to_arrow_schema(_SLOTS_SCHEMA)
    return pa.Table.from_batches(
        [to_record_batch(rows_to_columns(rows, *schema.names), schema)]
    )
