"""Exact token counts for texts and all of their prefixes.

Truncating a list of token ids does not give the token count of the truncated *text*, because a partial
last word is encoded differently, often into more tokens than the full word. A lookup table of prefix
counts (see :mod:`~wayweave.llm.prefix_bpe`) provides these counts without re-tokenizing.
It is built in a single pass with no shuffle.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayweave.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    lengths_to_group_ids,
    ranges,
)
from wayweave.llm.batches import Columns, to_list_array, with_text_columns
from wayweave.llm.prefix_bpe import PrefixBpe
from wayweave.llm.texts import TextBatch, iter_text_batches, strings
from wayweave.llm.vocabulary import Vocabulary

# Larger batches contain more repeated words, which only need to be tokenized once.
_TOKENIZE_BATCH_BYTES = 32 << 20
_MAX_TABLE_ENTRIES = 1 << 20
_CHUNKS_PER_CALL = 256
# Hangul vowels and final consonants, which compose with the preceding character like combining marks.
_TRAILING_JAMO = range(0x1160, 0x1200)


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    budgets: Sequence[int] = (),
    keep_table: bool = False,
) -> DataFrame:
    """Add ``n_tokens`` and ``fitting_chars``, the length of the longest prefix within each token budget.

    ``vocabulary`` must use end-of-word markers and drop whitespace. With ``keep_table``, also add
    ``prefix_tokens``, whose n-th element is the token count of the first n code points; see
    :func:`count_prefix_tokens` and :func:`longest_prefix_length`. A text is never truncated inside a
    special token or before a combining mark, and the table is null at those positions. Null and empty
    texts have zero tokens and an empty table. Rows are processed independently, so null ids and
    duplicate rows get no special handling.
    """
    bpe = PrefixBpe(vocabulary.definition()["model"])

    def count_batch(texts: TextBatch) -> Iterator[Columns]:
        chunks, chunk_offsets = vocabulary.chunks(texts)
        deltas = [
            _compute_token_deltas(batch, vocabulary, bpe)
            for _, batch in iter_text_batches(chunks.dictionary, _MAX_TABLE_ENTRIES)
        ]
        deltas = pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *deltas])
        n_chars = texts.char_counts()
        for rows in bounded_slices(n_chars, _MAX_TABLE_ENTRIES):
            chunk_ids = chunks.indices[
                chunk_offsets[rows.start] : chunk_offsets[rows.stop]
            ]
            yield _build_prefix_tables(
                deltas.take(chunk_ids).flatten(), n_chars[rows], budgets
            )

    schema = (
        "n_tokens bigint, fitting_chars array<bigint>"
        + ", prefix_tokens array<int>" * keep_table
    )
    return with_text_columns(docs, count_batch, schema, _TOKENIZE_BATCH_BYTES)


def count_prefix_tokens(prefix_counts: Column, n_chars: Column | int) -> Column:
    """Look up the token count of the first ``n_chars`` code points in a ``prefix_tokens`` column."""
    n_chars = F.least(F.lit(n_chars), F.size(prefix_counts)).cast("int")
    return F.when(n_chars > 0, F.element_at(prefix_counts, n_chars)).otherwise(0)


def longest_prefix_length(prefix_counts: Column, budget: Column | int) -> Column:
    """Return the length in code points of the longest prefix within ``budget`` tokens, using a ``prefix_tokens`` column."""
    return F.coalesce(
        F.array_max(
            F.transform(prefix_counts, lambda count, i: F.when(count <= budget, i + 1))
        ),
        F.lit(0),
    )


def _build_prefix_tables(
    deltas: pa.Array, n_chars: np.ndarray, budgets: Sequence[int]
) -> Columns:
    """Accumulate token deltas into per-text prefix counts and find the longest prefix within each budget."""
    offsets = lengths_to_offsets(n_chars)
    cumulative = lengths_to_offsets(deltas.fill_null(0).to_numpy())
    prefix_counts = cumulative[1:] - np.repeat(cumulative[offsets[:-1]], n_chars)
    can_truncate = deltas.is_valid().to_numpy(zero_copy_only=False)
    prefix_lengths = np.zeros((len(n_chars), len(budgets)), dtype=np.int64)
    for i, budget in enumerate(budgets):
        # Counts can decrease as a word grows, so find the last prefix within budget rather than the first over it.
        ends = np.flatnonzero(np.append(True, can_truncate & (prefix_counts <= budget)))
        prefix_lengths[:, i] = np.maximum(
            ends[np.searchsorted(ends, offsets[1:], side="right") - 1] - offsets[:-1], 0
        )
    return {
        "n_tokens": np.diff(cumulative[offsets]),
        "fitting_chars": to_list_array(
            np.arange(len(n_chars) + 1) * len(budgets), prefix_lengths.ravel()
        ),
        "prefix_tokens": to_list_array(
            offsets,
            pa.array(prefix_counts, mask=~can_truncate if deltas.null_count else None),
        ),
    }


def _compute_token_deltas(
    chunks: TextBatch, vocabulary: Vocabulary, bpe: PrefixBpe
) -> pa.ListArray:
    """Return the change in token count at each code point, or null if the text cannot be truncated after it."""
    char_offsets = lengths_to_offsets(chunks.char_counts())
    is_grapheme_start = ~_is_attached(chunks.code_points())
    is_grapheme_start[char_offsets[:-1]] = True
    normalized, grapheme_ends = _normalize_chunks(chunks, is_grapheme_start, vocabulary)

    starts, lengths = _find_words(normalized, vocabulary)
    word_byte_idx = ranges(starts, lengths)
    word_offsets = lengths_to_offsets(lengths)
    counts = bpe.prefix_counts(
        TextBatch(strings(normalized.data[word_byte_idx], word_offsets))
    )
    byte_deltas = np.zeros(len(normalized.data), dtype=np.int32)
    byte_deltas[word_byte_idx] = np.diff(counts, prepend=0)
    byte_deltas[starts] = counts[word_offsets[:-1]]

    can_truncate = np.append(is_grapheme_start[1:], True)
    deltas = np.zeros(len(can_truncate), dtype=np.int32)
    deltas[can_truncate] = np.diff(
        lengths_to_offsets(byte_deltas)[grapheme_ends], prepend=0
    )
    is_special = pc.is_in(
        chunks.column, pa.array(vocabulary.special_strings, pa.large_string())
    )
    for chunk_idx in pc.indices_nonzero(is_special).to_pylist():
        start, end = char_offsets[chunk_idx : chunk_idx + 2]
        can_truncate[start : end - 1], deltas[end - 1] = False, 1
    return to_list_array(char_offsets, pa.array(deltas, mask=~can_truncate))


def _is_attached(code_points: np.ndarray) -> np.ndarray:
    flags = np.bincount(code_points).astype(bool)
    for code_point in np.flatnonzero(flags).tolist():
        flags[code_point] = (
            unicodedata.category(chr(code_point))[0] == "M"
            or code_point in _TRAILING_JAMO
        )
    return flags[code_points]


def _normalize_chunks(
    chunks: TextBatch, is_grapheme_start: np.ndarray, vocabulary: Vocabulary
) -> tuple[TextBatch, np.ndarray]:
    """Return the normalized chunks, each with a trailing space, and the end offset of each grapheme in them.

    A grapheme here is a base character together with its combining marks.
    """
    split_mask = np.zeros(len(chunks.data), dtype=bool)
    split_mask[chunks.char_starts()[is_grapheme_start]] = True
    graphemes, grapheme_offsets = chunks.cut(split_mask)
    normalizer = vocabulary.tokenizer.normalizer
    normalized_values = [
        normalizer.normalize_str(grapheme) if normalizer else grapheme
        for grapheme in graphemes.dictionary.to_pylist()
    ]
    normalized = TextBatch(
        pa.array(normalized_values, pa.large_string()).take(graphemes.indices)
    )
    offsets = normalized.offsets[grapheme_offsets]
    padded = strings(
        np.insert(normalized.data, offsets[1:], ord(" ")),
        offsets + np.arange(len(offsets)),
    )
    return TextBatch(padded), normalized.offsets[1:] + lengths_to_group_ids(
        np.diff(grapheme_offsets)
    )


def _find_words(
    chunks: TextBatch, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offset and byte length of each word produced by the pre-tokenizer."""
    joined = TextBatch(
        strings(
            chunks.data,
            np.append(chunks.offsets[:-1:_CHUNKS_PER_CALL], len(chunks.data)),
        )
    )
    pre_tokenize = vocabulary.tokenizer.pre_tokenizer.pre_tokenize_str
    bounds = [
        np.array(
            [bound for _, span in pre_tokenize(text) for bound in span], dtype=np.int64
        )
        + char_offset
        for text, char_offset in zip(
            joined.column.to_pylist(), lengths_to_offsets(joined.char_counts())
        )
    ]
    starts, ends = (
        np.append(joined.char_starts(), len(joined.data))[np.concatenate(bounds)]
        .reshape(-1, 2)
        .T
    )
    return starts, ends - starts
