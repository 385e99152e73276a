"""Text batches stored as flat UTF-8 buffers, so tasks can split and hash words without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wayweave.llm.arrays import (
    bounded_slices,
    group_sums,
    mix64,
    lengths_to_offsets,
    ranges,
)

WHITE_SPACE = b" \t\n\v\f\r"
# Bytes of text a task processes at a time. Its working arrays use about 30 times as much memory.
BATCH_BYTES = 4 << 20


def strings(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """Build a zero-copy Arrow string array from the bytes between consecutive offsets."""
    buffers = pa.py_buffer(np.ascontiguousarray(offsets, dtype=np.int64)), pa.py_buffer(
        data
    )
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def isin_bytes(data: np.ndarray, values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that appear in ``values``."""
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in values for byte in range(256))),
        dtype=bool,
    )


class TextBatch:
    """A batch of texts where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``. Nulls become empty strings."""

    def __init__(self, column: pa.Array):
        self.column = column = column.fill_null("").cast(pa.large_string())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(
            offsets, dtype=np.int64, count=len(column) + 1, offset=8 * column.offset
        )
        self.data = np.frombuffer(data or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.column)

    def char_starts(self) -> np.ndarray:
        """Return the byte offset of each code point in ``data``."""
        return np.flatnonzero(self.data & 0xC0 != 0x80)

    def char_counts(self) -> np.ndarray:
        return pc.utf8_length(self.column).to_numpy()

    def code_points(self) -> np.ndarray:
        return np.frombuffer(
            self.data.tobytes().decode().encode("utf-32-le"), dtype="<u4"
        )

    def cut(self, split_mask: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split before each flagged byte and at text boundaries, returning the segments and their offsets per text."""
        split_mask = np.append(split_mask, True)
        split_mask[self.offsets] = True
        split_offsets = np.flatnonzero(split_mask)
        del split_mask
        segments = strings(self.data, split_offsets).dictionary_encode()
        pa.default_memory_pool().release_unused()
        return segments, np.searchsorted(split_offsets, self.offsets)


def iter_text_batches(
    column: pa.Array, max_bytes: int = BATCH_BYTES
) -> Iterator[tuple[slice, TextBatch]]:
    """Yield size-bounded batches of whole texts, each with the row slice it covers."""
    for rows in bounded_slices(
        pc.binary_length(column).fill_null(0).to_numpy(), max_bytes
    ):
        # Workers are reused across tasks, and Arrow would otherwise retain the memory of their largest batch.
        pa.default_memory_pool().release_unused()
        yield rows, TextBatch(column[rows])


class WordBatch:
    """The words of a text batch, split on ``separators`` with ASCII letters lowercased.

    ``starts`` and ``ends`` are byte offsets into the batch's data. Text ``i`` contains the words
    from ``offsets[i]`` up to ``offsets[i + 1]``.
    """

    def __init__(self, texts: TextBatch, separators: bytes = WHITE_SPACE):
        self._lowered = texts.data.tobytes().lower()
        self._inside = ~isin_bytes(
            np.frombuffer(self._lowered, dtype=np.uint8), separators
        )
        continues_word = np.zeros(len(self._inside) + 1, dtype=bool)
        continues_word[1:-1] = self._inside[1:] & self._inside[:-1]
        continues_word[texts.offsets] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._inside & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, texts.offsets)
        self.counts = np.diff(self.offsets)

    def spellings(self) -> pa.LargeStringArray:
        return strings(
            np.frombuffer(self._lowered, dtype=np.uint8)[self._inside],
            lengths_to_offsets(self.ends - self.starts),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across batches and machines."""
        uint64_windows = np.ndarray(
            len(self._lowered),
            dtype="<u8",
            buffer=self._lowered + bytes(8),
            strides=(1,),
        )
        lengths = self.ends - self.starts
        n_blocks = (lengths + 7) >> 3
        block_offsets = ranges(0, n_blocks) << 3
        remaining_bytes = (np.repeat(lengths, n_blocks) - block_offsets).astype(
            np.uint64
        )
        # The shift drops any bytes past the end of the word.
        blocks = uint64_windows[np.repeat(self.starts, n_blocks) + block_offsets] << (
            64 - 8 * np.minimum(remaining_bytes, 8)
        )
        return group_sums(
            mix64(blocks ^ mix64(remaining_bytes)), lengths_to_offsets(n_blocks)
        )
