"""Tokenizer files, and cutting texts into chunks that can be tokenized on their own.

Most chunks are single words, and a batch repeats each about ten times. Tokenizing only the distinct
ones gives the library's exact result for a fraction of the work.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import string
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from wayweave.llm.arrays import lengths_to_offsets
from wayweave.llm.texts import WHITE_SPACE, TextBatch, iter_text_batches, isin_bytes

# How byte-level vocabularies write the 256 bytes: visible ones as themselves, the others from U+0100 on.
_NON_PRINTABLE_BYTES = [*range(33), *range(127, 161), 173]
BYTE_SYMBOLS = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)

# The bytes with which white space outside ASCII starts in UTF-8.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_BYTES_PER_CALL = 32 << 10


class Vocabulary:
    """A byte-level BPE file of the ``tokenizers`` library that splits at white space and punctuation.

    The file is read where the job is submitted and travels with it.
    """

    def __init__(self, path: str | Path):
        self._json = Path(path).read_text(encoding="utf-8")
        definition = self.definition()
        splitter = definition["pre_tokenizer"] or {}
        steps = [
            step
            for step in splitter.get("pretokenizers", [splitter])
            if step.get("type") == "ByteLevel"
        ]
        if (
            definition["model"]["type"] != "BPE"
            or not steps
            or steps[0]["add_prefix_space"]
        ):
            raise ValueError(
                f"{path} is not a byte-level BPE tokenizer without a prefix space"
            )
        added = definition["added_tokens"]
        if any(
            token[option]
            for token in added
            for option in ("lstrip", "rstrip", "single_word", "normalized")
        ):
            raise ValueError(
                f"{path} has special tokens that depend on their neighbours"
            )
        self.special_strings = [token["content"] for token in added]
        self._leaves_words_alone = steps[0] is splitter and not definition["normalizer"]
        self._leaves_words_alone &= not any(
            text.lstrip().isalpha() for text in self.special_strings
        )

    @classmethod
    def named(cls, name: str, folder: str | None = None) -> Vocabulary:
        """A file of ``folder``, by default of the one that ``TOKENIZER_DIR`` names."""
        return cls(Path(folder or os.environ["TOKENIZER_DIR"], name))

    def definition(self) -> dict:
        return json.loads(self._json)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def chunks(self, texts: TextBatch) -> tuple[pa.DictionaryArray, np.ndarray]:
        """The chunks of all texts, and the offsets of each text's chunks. A special string is one chunk."""
        data = texts.data
        specials = sorted(
            (text.encode() for text in self.special_strings), key=len, reverse=True
        )
        # Only the last white space before a word is sure to start a token.
        unsure = (
            WHITE_SPACE
            + _UNICODE_SPACE_LEAD_BYTES
            + bytes(special[0] for special in specials)
        )
        is_cut = np.zeros(len(data) + 1, dtype=bool)
        is_cut[:-2] = isin_bytes(data[:-1], WHITE_SPACE) & ~isin_bytes(data[1:], unsure)
        is_cut[texts.offsets - 1] = False
        is_cut[1:-1] |= isin_bytes(
            data[:-1], string.ascii_letters.encode()
        ) & isin_bytes(data[1:], b",.")

        any_special = re.compile(b"|".join(map(re.escape, specials)))
        if specials and any_special.search(data.data):
            for start, end in zip(
                texts.offsets[:-1].tolist(), texts.offsets[1:].tolist()
            ):
                for match in any_special.finditer(data.data, start, end):
                    is_cut[match.start() : match.end()] = False
                    is_cut[list(match.span())] = True
        return texts.cut(is_cut[:-1])

    def encode(self, chunks: pa.Array) -> pa.ListArray:
        """The token ids of each chunk. A plain word goes straight to the model, which takes a quarter of the time."""
        parts = [pa.array([], pa.list_(pa.uint32()))]
        tokenize = self.tokenizer.model.tokenize
        for _, some in iter_text_batches(chunks, _BYTES_PER_CALL):
            is_word = self._are_plain_words(some)
            symbols = codecs.charmap_decode(
                some.data.tobytes(), "strict", BYTE_SYMBOLS
            )[0]
            bounds = zip(
                some.offsets[:-1][is_word].tolist(), some.offsets[1:][is_word].tolist()
            )
            others = some.column.filter(~is_word).to_pylist()
            ids = [
                [token.id for token in tokenize(symbols[start:end])]
                for start, end in bounds
            ]
            ids += (
                encoding.ids
                for encoding in self.tokenizer.encode_batch_fast(
                    others, add_special_tokens=False
                )
            )
            parts.append(
                pa.array(ids, parts[0].type).take(
                    np.argsort(np.argsort(~is_word, kind="stable"))
                )
            )
        return pa.concat_arrays(parts)

    def _are_plain_words(self, chunks: TextBatch) -> np.ndarray:
        """Whether each chunk is only letters, after at most one space. The tokenizer itself says what a letter is."""
        points = chunks.code_points()
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        is_other = np.bincount(points).astype(bool)
        for point in np.flatnonzero(is_other).tolist():
            is_other[point] = len(split(f"a{chr(point)}")) > 1
        firsts = lengths_to_offsets(chunks.char_counts())[:-1]
        is_odd = is_other[points]
        is_odd[firsts] &= points[firsts] != ord(" ")
        return ~np.logical_or.reduceat(is_odd, firsts) & self._leaves_words_alone
