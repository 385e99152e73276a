"""BPE token counts for every prefix of a word, computed by dynamic programming.

A token sequence is a valid BPE encoding if and only if every adjacent pair is *compatible*: encoding the pair's
bytes alone yields the same two tokens (Berglund and van der Merwe 2023). The encoding of a prefix is therefore that
of a shorter prefix plus one token: the only one that ends at this position and is compatible with its predecessor.

Word-final tokens differ from word-internal ones. Each prefix therefore has two entries: an
*open* one, which longer prefixes extend, and a *closed* one for the prefix as a complete word.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pandas as pd

from wayweave.llm.texts import TextBatch
from wayweave.llm.vocabulary import BYTE_SYMBOLS

_OPEN, _CLOSED = 0, 1
# Token IDs follow creation order: 256 open bytes, 256 closed bytes, then one per merge.
_FIRST_MERGE_ID = 512
_NO_MERGE = 1 << 40
# With this few words remaining, NumPy call overhead makes a plain Python loop faster.
_SMALL_BATCH_WORDS = 256


class PrefixBpe:
    """Prefix token counter for a byte-level BPE model with an end-of-word suffix."""

    def __init__(self, model: dict):
        suffix = model.get("end_of_word_suffix")
        if not suffix or model.get("ignore_merges") or model.get("dropout"):
            raise ValueError(
                "prefix counts need a plain BPE model that marks the ends of words"
            )
        token_ids = {
            name: i
            for i, name in enumerate(
                [*BYTE_SYMBOLS, *(symbol + suffix for symbol in BYTE_SYMBOLS)]
            )
        }
        vocab = [(bytes([i % 256]), i // 256) for i in range(_FIRST_MERGE_ID)]
        merge_pairs = [(-1, -1)] * _FIRST_MERGE_ID
        for merge in model["merges"]:
            names = merge.split(" ") if isinstance(merge, str) else merge
            left, right = (token_ids[name] for name in names)
            if token_ids.setdefault("".join(names), len(merge_pairs)) != len(
                merge_pairs
            ):
                raise ValueError(f"two merges make the token {''.join(names)!r}")
            merge_pairs.append((left, right))
            vocab.append((vocab[left][0] + vocab[right][0], vocab[right][1]))
        self._left, self._right = np.array(merge_pairs).T
        self._merges = pd.Index(
            self._left[_FIRST_MERGE_ID:] << 32 | self._right[_FIRST_MERGE_ID:]
        )

        # Build a trie of the reversed tokens. Transition ``i`` in the index leads to node ``i + 1``.
        transitions, terminal_nodes = {}, []
        for token_bytes, _ in vocab:
            node = 0
            for byte in reversed(token_bytes):
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            terminal_nodes.append(node)
        self._steps = pd.Index(list(transitions))
        self._token_at = np.full((2, len(transitions) + 1), -1)
        self._token_at[[kind for _, kind in vocab], terminal_nodes] = np.arange(
            len(vocab)
        )

    def prefix_counts(self, words: TextBatch) -> np.ndarray:
        """Return the token count of the prefix ending at each byte, encoded as a complete word."""
        last_tokens, counts = np.zeros((2, 2, len(words.data)), dtype=np.int32)
        starts = words.offsets[:-1]
        lengths = np.diff(words.offsets)
        active, prefix_len = np.flatnonzero(lengths), 0
        prefix_ids = np.zeros(len(active), dtype=np.int64)
        while len(active) > _SMALL_BATCH_WORDS:
            ends = starts[active] + prefix_len
            prefix_len = prefix_len + 1
            # Deduplicate shared prefixes so each is computed only once.
            prefix_ids, unique_prefixes = pd.factorize(
                prefix_ids << 8 | words.data[ends]
            )
            unique_ends = np.empty(len(unique_prefixes), dtype=np.int64)
            unique_ends[prefix_ids] = ends
            self._extend_all(words.data, unique_ends, prefix_len, last_tokens, counts)
            for table in (last_tokens, counts):
                table[:, ends] = table[:, unique_ends[prefix_ids]]
            has_more_bytes = lengths[active] > prefix_len
            active = active[has_more_bytes]
            prefix_ids = prefix_ids[has_more_bytes]
        for word_slice in map(slice, starts[active], words.offsets[active + 1]):
            state = (
                last_tokens[_OPEN, word_slice].tolist(),
                counts[:, word_slice].tolist(),
            )
            counts[:, word_slice] = self._finish(
                words.data[word_slice].tobytes(), prefix_len, *state
            )
        return counts[_CLOSED]

    def _extend_all(
        self,
        data: np.ndarray,
        ends: np.ndarray,
        prefix_len: int,
        last_tokens: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        """Update ``last_tokens`` and ``counts`` in place for the ``prefix_len``-byte prefixes ending at ``ends``."""
        node = np.zeros(len(ends), dtype=np.int64)
        for token_len in range(1, prefix_len + 1):
            node = self._steps.get_indexer(node << 8 | data[ends - token_len + 1]) + 1
            ends, node = ends[node > 0], node[node > 0]
            if not len(ends):
                return
            kind, row = np.nonzero(self._token_at[:, node] >= 0)
            token = self._token_at[kind, node[row]]
            end = ends[row]
            prev_count = 0
            if token_len < prefix_len:
                is_compatible = self._stay_apart(
                    last_tokens[_OPEN, end - token_len].astype(np.int64), token
                )
                kind = kind[is_compatible]
                token = token[is_compatible]
                end = end[is_compatible]
                prev_count = counts[_OPEN, end - token_len]
            last_tokens[kind, end], counts[kind, end] = token, prev_count + 1

    def _stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return a mask of the compatible token pairs.

        Undo the merges at each pair's boundary in reverse order, checking that no merge across it would apply first.
        """
        is_compatible = np.ones(len(a), dtype=bool)
        pair_idx = np.arange(len(a))
        merge_limit = _NO_MERGE
        while len(pair_idx):
            rank = self._merges.get_indexer(a << 32 | b)
            crosses_boundary = (rank >= 0) & (_FIRST_MERGE_ID + rank < merge_limit)
            is_compatible[pair_idx[crosses_boundary]] = False
            is_pending = ~crosses_boundary & (np.maximum(a, b) >= _FIRST_MERGE_ID)
            pair_idx = pair_idx[is_pending]
            a = a[is_pending]
            b = b[is_pending]
            # When ranks tie, the leftmost merge is applied first.
            a, b, merge_limit = np.where(
                a > b, (self._right[a], b, a), (a, self._left[b], b + 1)
            )
        return is_compatible

    def _finish(
        self,
        word: bytes,
        prefix_len: int,
        last_tokens: list[int],
        counts: list[list[int]],
    ) -> list[list[int]]:
        """Apply the same recurrence to one word in pure Python, resuming after its first ``prefix_len`` bytes."""
        transitions, token_at, merges, left, right = self._plain_tables

        def is_compatible(a: int, b: int) -> bool:
            merge_limit = _NO_MERGE
            while merges.get(a << 32 | b, _NO_MERGE) >= merge_limit:
                if max(a, b) < _FIRST_MERGE_ID:
                    return True
                a, b, merge_limit = (right[a], b, a) if a > b else (a, left[b], b + 1)
            return False

        for end in range(prefix_len, len(word)):
            node, start = 0, end
            while start >= 0 and (node := transitions.get(node << 8 | word[start])):
                for kind, token in enumerate(token_at[node]):
                    if token >= 0 and (
                        start == 0 or is_compatible(last_tokens[start - 1], token)
                    ):
                        counts[kind][end] = 1 + (
                            counts[_OPEN][start - 1] if start else 0
                        )
                        if kind == _OPEN:
                            last_tokens[end] = token
                start -= 1
        return counts

    @cached_property
    def _plain_tables(self) -> tuple[dict, list, dict, list, list]:
        transitions = {key: node for node, key in enumerate(self._steps.tolist(), 1)}
        merges = {
            key: token
            for token, key in enumerate(self._merges.tolist(), _FIRST_MERGE_ID)
        }
        return (
            transitions,
            list(zip(*self._token_at.tolist())),
            merges,
            self._left.tolist(),
            self._right.tolist(),
        )
