"""Convert texts to sets of hashed word shingles."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from wayweave.llm.arrays import (
    RollingHash,
    group_sums,
    mix64,
    lengths_to_offsets,
    lengths_to_group_ids,
    ranges,
    run_start_mask,
)
from wayweave.llm.texts import TextBatch, WordBatch


class ShingleSets:
    """The shingle sets of a batch of texts.

    Set ``i`` is ``tokens[offsets[i]:offsets[i + 1]]``, sorted. Equal sets have equal ``ids``.

    A text with fewer than ``width`` words produces a single shingle of all its words, and a text with
    no words produces none. Tokens are 64-bit hashes.

    Each set has a 128-bit digest. Its id is the first half of the digest, or the second half if the first
    is listed in ``clashing``, the first halves known to collide between different sets in the corpus.
    """

    def __init__(self, texts: TextBatch, width: int, clashing: Sequence[int] = ()):
        words = WordBatch(texts)
        shingle_counts = np.maximum(words.counts - width + 1, words.counts > 0)
        text_idx = lengths_to_group_ids(shingle_counts)
        widths = np.minimum(words.counts, width)[text_idx]
        tokens = RollingHash(words.hashes()).of(
            ranges(words.offsets[:-1], shingle_counts), widths
        )
        sort_groups(tokens, lengths_to_offsets(shingle_counts))
        is_first = run_start_mask(text_idx, tokens)
        self.tokens = tokens[is_first]
        self.sizes = np.bincount(text_idx[is_first], minlength=len(texts))
        self.offsets = lengths_to_offsets(self.sizes)
        self.ids = self.first_halves()
        if (has_collision := np.isin(self.ids, clashing)).any():
            self.ids[has_collision] = self.second_halves()[has_collision]

    def first_halves(self) -> np.ndarray:
        return mix64(group_sums(self.tokens, self.offsets)).view(np.int64)

    def second_halves(self) -> np.ndarray:
        return mix64(group_sums(mix64(self.tokens), self.offsets)).view(np.int64)


def sort_groups(values: np.ndarray, offsets: np.ndarray) -> None:
    """Sort each group in place. Many small sorts are several times faster than a single two-key sort."""
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
