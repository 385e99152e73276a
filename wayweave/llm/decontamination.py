"""Detect benchmark contamination in training documents.

Each task builds a word-level FM-index over one *shard* of documents at a time, searches it for all
benchmark windows, locates the occurrences and merges them into spans. Words are compared as strings,
not by hash. Documents are never shuffled. The benchmark is tokenized and dictionary-encoded once, then
streamed from shared storage one block at a time, so neither dataset has to fit in memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayweave.llm.arrays import (
    distinct,
    group_sums,
    lengths_to_offsets,
    lengths_to_group_ids,
    ranges,
    run_start_mask,
)
from wayweave.llm.batches import Columns, to_list_array, map_batches, with_text_columns
from wayweave.llm.fm_index import FmIndex
from wayweave.llm.spans import merge_ranges, replace_spans
from wayweave.llm.texts import TextBatch, WordBatch, iter_text_batches
from wayweave.scratch import materialize
from wayweave.sources.files import open_file, list_table_files

# All ASCII characters except digits and lowercase letters; text is lowercased before tokenization.
_SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
_END, _BORDER, _FIRST_WORD = 0, 1, 2
_BLOCK_ITEMS = 8192
# Dictionary-encoded benchmark items: ``codes`` holds each word's index into the block's ``vocabulary``.
_BLOCKS_SCHEMA = "item_ids array<string>, n_words array<bigint>, vocabulary array<string>, codes binary"
_BIGRAM_HASH_BITS = 23

_CONTAMINATION_SCHEMA = "n_words bigint, n_hit bigint, item_ids array<string>, spans array<struct<start: bigint, end: bigint>>"


def mark_contamination(
    docs_df: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark items (``item_id``, ``text``).

    A *window* is an n-gram of ``window`` words from an item, or the whole item if it is shorter. Words
    are split on ASCII punctuation and whitespace, with A to Z lowercased. The added columns are
    ``n_words``; ``n_hit``, the number of words covered by any matching window; the merged ``spans`` of
    those words; and ``item_ids``, the distinct ids of the matching items, sorted as strings.

    Texts that are null or have no words never match, on either side. An item with a null id still matches
    but is omitted from ``item_ids``. Rows are processed independently, so duplicates get the same result.
    """
    if window < 1:
        raise ValueError(f"a window has at least one word, not {window}")
    benchmark = benchmark.selectExpr(
        "string(item_id) AS item_id", "string(text) AS text"
    )
    files = list_table_files(
        materialize(map_batches(benchmark.distinct(), _encode_items, _BLOCKS_SCHEMA))
    )

    def iter_blocks() -> Iterator[pa.StructScalar]:
        for uri in files:
            with open_file(uri) as file:
                for batch in pq.ParquetFile(file).iter_batches(1, use_threads=False):
                    yield from batch.to_struct_array()

    return with_text_columns(
        docs_df,
        lambda texts: [_IndexShard(texts).findings(iter_blocks(), window)],
        _CONTAMINATION_SCHEMA,
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop rows that contain any benchmark window, leaving the others unchanged."""
    marked_df = mark_contamination(
        docs_df.select(F.struct("*").alias("row"), "text"), benchmark, window
    )
    return marked_df.filter("n_hit = 0").select("row.*")


def remove_contaminated_spans(
    docs_df: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Remove the spans found by :func:`mark_contamination` from ``text``, keeping all rows."""
    marked_df = mark_contamination(
        docs_df.select(F.struct("*").alias("row"), "text"), benchmark, window
    )
    cleaned_row = F.col("row").withField(
        "text", replace_spans(F.col("text"), F.col("spans"))
    )
    return marked_df.select(cleaned_row.alias("row")).select("row.*")


def _encode_items(batch: pa.RecordBatch) -> Iterator[Columns]:
    for items in (
        batch[start : start + _BLOCK_ITEMS]
        for start in range(0, len(batch), _BLOCK_ITEMS)
    ):
        for rows, texts in iter_text_batches(items["text"]):
            words = WordBatch(texts, _SEPARATORS)
            encoded = words.spellings().dictionary_encode()
            list_columns = {
                "item_ids": items["item_id"][rows],
                "n_words": words.counts,
                "vocabulary": encoded.dictionary,
            }
            block = {
                name: to_list_array(np.array([0, len(values)]), values)
                for name, values in list_columns.items()
            }
            yield block | {
                "codes": [encoded.indices.to_numpy().astype("<i4").tobytes()]
            }


def _hash_bigrams(symbols: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent symbols."""
    symbols = symbols.astype(np.uint32)
    return (
        symbols[:-1] * np.uint32(0x9E3779B1) + symbols[1:] * np.uint32(0x85EBCA6B)
    ) >> (32 - _BIGRAM_HASH_BITS)


class _IndexShard:
    """An FM-index over a batch of texts. A separator symbol follows each text so that matches cannot span texts."""

    def __init__(self, texts: TextBatch):
        self._texts = texts
        self._words = WordBatch(texts, _SEPARATORS)
        encoded = self._words.spellings().dictionary_encode()
        self._vocabulary = encoded.dictionary
        symbols = np.insert(
            encoded.indices.to_numpy() + _FIRST_WORD, self._words.offsets[1:], _BORDER
        )
        self._index = FmIndex(np.append(symbols, _END))
        self._has_pair = np.zeros(1 << _BIGRAM_HASH_BITS, dtype=bool)
        self._has_pair[_hash_bigrams(symbols)] = True
        self._text_starts = self._words.offsets + np.arange(len(texts) + 1)

    def findings(self, benchmark: Iterable[pa.StructScalar], window: int) -> Columns:
        starts = ends = np.zeros(0, dtype=np.int64)
        hits = [pa.table({"row": starts, "item_id": pa.array([], pa.string())})]
        for block in benchmark:
            match_starts, match_ends, row, item_idx = self._search(block, window)
            starts, ends = merge_ranges(
                np.append(starts, match_starts), np.append(ends, match_ends)
            )
            hits.append(
                pa.table(
                    {"row": row, "item_id": block["item_ids"].values.take(item_idx)}
                ).drop_null()
            )

        hits = pa.concat_tables(hits).sort_by(
            [("row", "ascending"), ("item_id", "ascending")]
        )
        row = hits["row"].to_numpy()
        item_ids = hits["item_id"].combine_chunks()
        is_first = run_start_mask(row, item_ids.dictionary_encode().indices.to_numpy())
        n_items = np.bincount(row[is_first], minlength=len(self._texts))
        span_offsets = np.searchsorted(starts, self._text_starts)
        return {
            "n_words": self._words.counts,
            "n_hit": group_sums(ends - starts, span_offsets),
            "item_ids": to_list_array(
                lengths_to_offsets(n_items), item_ids.filter(is_first)
            ),
            "spans": to_list_array(
                span_offsets,
                self._in_code_points(
                    starts, ends, lengths_to_group_ids(np.diff(span_offsets))
                ),
            ),
        }

    def _windows(self, block: pa.StructScalar, window: int) -> tuple[np.ndarray, ...]:
        """Return the block re-encoded in this shard's symbols, and the item, end and length of each candidate window.

        Prefiltering pays off because nearly every window of a large benchmark has a bigram absent from this shard.
        """
        vocab_idx = (
            pc.index_in(block["vocabulary"].values, self._vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        symbols = np.where(vocab_idx < 0, -1, vocab_idx + _FIRST_WORD).take(
            np.frombuffer(block["codes"].as_buffer(), "<i4")
        )
        n_words = block["n_words"].values.to_numpy()
        has_bigram = self._has_pair.take(_hash_bigrams(symbols))
        offsets = lengths_to_offsets(n_words)
        can_extend = np.pad(has_bigram, (0, window + 1))
        can_extend[offsets[1:] - 1] = False
        is_candidate = np.ones(len(symbols), dtype=bool)
        for shift in range(window - 1):
            is_candidate &= can_extend[shift : shift + len(symbols)]
        is_candidate[offsets[:-1][(n_words > 0) & (n_words < window)]] = True
        starts = np.flatnonzero(is_candidate)
        item_idx = np.searchsorted(offsets, starts, side="right") - 1
        lengths = np.minimum(n_words, window)[item_idx]
        return symbols, item_idx, starts + lengths, lengths

    def _search(self, block: pa.StructScalar, window: int) -> tuple[np.ndarray, ...]:
        """Return the starts and ends of all occurrences of the block's windows, and the matching (text, item) pairs."""
        symbols, item_idx, ends, lengths = self._windows(block, window)
        low, high = self._index.search(symbols, ends, lengths)

        # Identical windows share an FM-index range, so each is located once however many items contain it.
        matched = np.flatnonzero(low < high)
        matched = matched[
            np.lexsort((item_idx[matched], lengths[matched], low[matched]))
        ]
        matched = matched[
            run_start_mask(low[matched], lengths[matched], item_idx[matched])
        ]
        is_new_ngram = run_start_mask(low[matched], lengths[matched])
        ngrams = matched[is_new_ngram]
        occurrence_ngram = lengths_to_group_ids((high - low)[ngrams])
        starts = self._index.locate(ranges(low[ngrams], (high - low)[ngrams]))

        n_texts = len(self._texts)
        postings = distinct(
            occurrence_ngram * n_texts
            + np.searchsorted(self._text_starts, starts, side="right")
            - 1
        )
        doc_freq = np.bincount(postings // n_texts)
        match_ngram = np.cumsum(is_new_ngram) - 1
        row = (
            postings[
                ranges(lengths_to_offsets(doc_freq)[match_ngram], doc_freq[match_ngram])
            ]
            % n_texts
        )
        item_text_pairs = distinct(
            np.repeat(item_idx[matched], doc_freq[match_ngram]) * n_texts + row
        )
        return (
            starts,
            starts + lengths[ngrams][occurrence_ngram],
            item_text_pairs % n_texts,
            item_text_pairs // n_texts,
        )

    def _in_code_points(
        self, starts: np.ndarray, ends: np.ndarray, row: np.ndarray
    ) -> pa.StructArray:
        continuation_bytes = np.flatnonzero(self._texts.data & 0xC0 == 0x80)
        first_word = starts - row
        last_word = ends - row - 1
        byte_offsets = np.stack(
            [
                self._texts.offsets[row],
                self._words.starts[first_word],
                self._words.ends[last_word],
            ]
        )
        text_start, start, end = byte_offsets - np.searchsorted(
            continuation_bytes, byte_offsets
        )
        return pa.StructArray.from_arrays(
            [start - text_start, end - text_start], ["start", "end"]
        )
