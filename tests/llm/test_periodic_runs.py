import re
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_rows_equal
from tests.llm.corpus import findings, make_edge_case_documents, generate_text, table
from wayweave.llm.internal_matching import BlockIndex
from wayweave.llm.periodic_runs import collapse_runs, find_runs, mark_runs

SYMBOLS = st.lists(st.integers(0, 2), min_size=1, max_size=4)
# Repeat sequences recursively to generate nested and adjacent runs.
NESTED_REPEATS = st.recursive(
    SYMBOLS,
    lambda inner: st.lists(st.tuples(inner, st.integers(1, 9)), max_size=4).map(
        lambda parts: [symbol for part, repeats in parts for symbol in part * repeats][
            :250
        ]
    ),
    max_leaves=8,
)


def split(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def brute_force_runs(words, min_length):
    """Find periodic runs by trying every period, keeping the smallest period for each span."""
    period_by_span = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for is_equal, group in groupby(a == b for a, b in zip(words, words[period:])):
            group_size = len([*group])
            if is_equal and group_size + period >= max(min_length, 2 * period):
                period_by_span.setdefault((start, group_size + period), period)
            start += group_size
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapsed(words, runs):
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )


def find_run_tuples(symbols, min_length):
    return [
        *map(tuple, find_runs(np.array(symbols, dtype=np.int64), min_length).T.tolist())
    ]


@settings(deadline=None, database=None, max_examples=400)
@given(NESTED_REPEATS, st.sampled_from([0, 2, 5, 12, 13, 30]))
def test_find_runs_matches_brute_force(symbols, min_length):
    assert find_run_tuples(symbols, min_length) == brute_force_runs(symbols, min_length)


def fibonacci_word(n_steps):
    previous, current = [0], [0, 1]
    for _ in range(n_steps):
        previous, current = current, current + previous
    return current


@pytest.mark.parametrize(
    "symbols",
    [
        fibonacci_word(13),
        [i.bit_count() % 2 for i in range(1000)],
        ([0, 1] * 150 + [0]) * 2,
        ([0] * 70 + [1] * 45 + [0] * 33 + [2]) * 3,
        [0] * 90 + [1] + [0] * 64 + [1] + [0] * 20,
    ],
    ids=[
        "fibonacci",
        "thue-morse",
        "touching stretches",
        "stretches apart",
        "uneven ends",
    ],
)
def test_finds_runs_in_highly_repetitive_sequences(symbols):
    assert find_run_tuples(symbols, 12) == brute_force_runs(symbols, 12) != []


@settings(deadline=None, database=None, max_examples=100)
@given(st.lists(st.integers(0, 2), min_size=12, max_size=60), st.integers(0, 70))
def test_block_index_finds_next_occurrence(symbols, min_start):
    index = BlockIndex(np.array([*symbols, -1]))
    starts = np.arange(len(symbols) - 1)
    actual = index.next_occurrence(
        index.rows_of(1, starts), np.full(len(starts), min_start)
    )
    for start, pos in zip(starts, actual):
        occurrences = [
            other
            for other in starts
            if symbols[other : other + 2] == symbols[start : start + 2]
        ]
        assert len(occurrences) == 1 or min(pos, 99) == min(
            (p for p in occurrences if p >= min_start), default=99
        )


def test_collapse_runs_matches_reference_on_edge_cases(cluster):
    phrase = generate_text("loop", 7)
    texts = [
        f"{phrase} {phrase}",
        f"intro\t{phrase}\n{phrase}  {phrase} end",
        "la La " * 5 + "la LA",
        "so " * 11,
        "so " * 11,
    ]
    rows = [*enumerate(texts), *make_edge_case_documents()]
    # The long random text has no runs and is too long for the brute-force search.
    runs = {
        text: brute_force_runs(split(text), 12) if len(split(text)) < 9000 else []
        for _, text in rows
    }
    actual = findings(
        collapse_runs(table(cluster(), rows).selectExpr("*", "1 AS runs")),
        "runs",
        "collapsed",
    )
    assert_rows_equal(
        [
            (doc_id, text, [tuple(run.values()) for run in doc_runs], cleaned)
            for doc_id, text, doc_runs, cleaned in actual
        ],
        [
            (doc_id, text, runs[text], collapsed(split(text), runs[text]))
            for doc_id, text in rows
        ],
    )
    assert runs[texts[1]] == [(1, 21, 7)] and runs[texts[2]] == runs[texts[3]] == []


def test_handles_very_long_runs_and_empty_input(cluster):
    long_text = generate_text("chapter", 70_001)
    docs = table(
        cluster(), [(1, f"title {long_text} {long_text}"), (2, "ha " * 300_000)]
    )
    actual = {
        doc_id: [tuple(run.values()) for run in runs]
        for doc_id, _, runs in findings(mark_runs(docs), "runs")
    }
    assert actual == {1: [(1, 140_002, 70_001)], 2: [(0, 300_000, 1)]}
    assert findings(collapse_runs(docs.limit(0)), "runs", "collapsed") == []
