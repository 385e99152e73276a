import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_rows_equal, rows_of
from tests.llm.corpus import make_edge_case_documents, generate_text, table
from wayweave.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    pack_shortest_first,
)
from wayweave.llm.vocabulary import Vocabulary

BYTES = "byte_bpe_50k.json"
CAPACITY = 48
END = 0
PAD = -1
TEXT_FRAGMENTS = [
    *"   \n\n\t.,'<1a",
    "'ll",
    "\r\n",
    "The",
    "é",
    "\xa0",
    "\x85",
    "\u2003",
    "\u3000",
    "\x1c",
    "<|endoftext|>",
]


def tokenize_and_pack(spark, rows, capacity=CAPACITY):
    return pack_pieces(
        tokenize_and_split(table(spark, rows), Vocabulary.named(BYTES), capacity, END),
        capacity,
    )


@settings(deadline=None, database=None, max_examples=200)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 12)))
def test_patterns_match_naive_shortest_pack_first(histogram):
    pack_lengths = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        pack_lengths.sort()
        pack_lengths.append(
            length
            + (
                pack_lengths.pop(0)
                if pack_lengths and pack_lengths[0] + length <= 20
                else 0
            )
        )
    planned_packs = [
        [length for length, repeats in pattern for _ in range(repeats)]
        for pattern in Counter(pack_shortest_first(histogram, 20)).elements()
    ]
    assert sorted(map(sum, planned_packs)) == sorted(pack_lengths)
    assert Counter(length for pack in planned_packs for length in pack) == histogram


def test_pattern_count_is_bounded_regardless_of_corpus_size():
    rng = random.Random(0)
    assert (
        len(
            pack_shortest_first(
                {length: rng.randrange(10**12) for length in range(1, 257)}, 256
            )
        )
        <= 2 * 256
    )


def test_every_token_is_packed_exactly_once(cluster):
    rng = random.Random(2)
    tokenizer = Vocabulary.named(BYTES).tokenizer
    rows = [
        (i, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(90))))
        for i in range(900)
    ] + make_edge_case_documents()
    pieces = tokenize_and_pack(cluster(), rows)
    actual, by_sequence = [], defaultdict(list)
    for piece in sorted(rows_of(pieces), key=lambda piece: piece.offset):
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert (piece.offset, piece.length) == (
            len(by_sequence[piece.sequence_id]),
            len(ids),
        )
        by_sequence[piece.sequence_id] += ids
        actual.append((piece.doc_id, piece.start, piece.doc_tokens, ids))

    tokenized = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, END])
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, i, len(ids), ids[i : i + CAPACITY])
        for doc_id, ids in tokenized
        for i in range(0, len(ids), CAPACITY)
    ]
    assert_rows_equal(actual, expected)
    assert (
        sorted(by_sequence) == [*range(len(by_sequence))]
        and max(map(len, by_sequence.values())) == CAPACITY
    )
    assembled = rows_of(assemble_sequences(pieces, CAPACITY, PAD))
    assert {
        row.sequence_id: [i for i in row.input_ids if i != PAD] for row in assembled
    } == by_sequence


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    sequences = rows_of(
        assemble_sequences(
            tokenize_and_pack(spark, [(1, " a" * 7), (2, " a" * 8)], 12), 12, PAD
        )
    )
    assert_rows_equal(
        [(row.doc_ids, row.input_ids[7:]) for row in sequences],
        [([1], [END]), ([2], [257, END, *[PAD] * 3])],
    )


def test_packing_is_independent_of_row_order(spark):
    rows = [(i, generate_text(i % 9, i % 9)) for i in range(3000)]
    assert_rows_equal(
        rows_of(tokenize_and_pack(spark, rows)),
        rows_of(tokenize_and_pack(spark, rows[::-1])),
    )


def test_empty_input_produces_no_sequences(spark):
    assert (
        assemble_sequences(tokenize_and_pack(spark, []), CAPACITY, PAD).collect() == []
    )


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(
            spark.sql(
                "SELECT 1L AS doc_id, 0L AS start, 9L AS length, 9L AS doc_tokens"
            ),
            8,
        )
