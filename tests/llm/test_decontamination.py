import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    findings,
    make_edge_case_documents,
    generate_text,
    table,
    words_of,
)
from wayweave.llm import decontamination
from wayweave.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    mark_contamination,
)
from wayweave.llm.fm_index import FmIndex, suffix_array

ITEMS = "item_id bigint, text string"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SYMBOLS = st.lists(st.integers(1, 5), max_size=150)


def reference_contamination(text, items, window):
    words = words_of(text, WORD)
    matched_positions = set()
    matched_item_ids = set()
    ngram_positions = {}
    for item_id, item in items:
        item = words_of(item, WORD)
        n = min(len(item), window)
        if n not in ngram_positions:
            ngram_positions[n] = {}
            for pos in range(len(words) - n + 1) if n else ():
                ngram_positions[n].setdefault(tuple(words[pos : pos + n]), []).append(
                    pos
                )
        for start in range(len(item) - n + 1):
            for pos in ngram_positions[n].get(tuple(item[start : start + n]), ()):
                matched_positions.update(range(pos, pos + n))
                matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
    )


@settings(deadline=None, database=None)
@given(SYMBOLS)
def test_suffix_array_is_sorted(symbols):
    symbols = [*symbols, 0]
    assert suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda pos: symbols[pos:]
    )


@settings(deadline=None, database=None)
@given(
    SYMBOLS,
    st.lists(st.sampled_from([-1, 1, 1, 2, 3, 4, 5]), min_size=1, max_size=3),
    st.integers(1, 9),
)
def test_fm_index_locates_all_occurrences(symbols, pattern, sample_rate):
    symbols = [5, *symbols, 0]
    index = FmIndex(np.array(symbols), sample_rate)
    size = np.array([len(pattern)])
    (low,), (high,) = index.search(np.array(pattern), size, size)
    expected = [
        pos
        for pos in range(len(symbols))
        if symbols[pos : pos + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(low, high))) == expected


def test_contamination_matches_sliding_window_reference(cluster, monkeypatch):
    monkeypatch.setattr(decontamination, "_BLOCK_ITEMS", 4)
    spark = cluster()
    rows = [
        (i, generate_text(i, i % 40, vocabulary=4).title()) for i in range(200)
    ] + make_edge_case_documents()
    items = [
        (i, generate_text(-i, 3 + i % 9, vocabulary=5).replace(" ", ", "))
        for i in range(1, 25)
    ]
    items += [
        items[0],
        (2, "One!"),
        (30, None),
        (31, "?"),
        (None, generate_text("twice", 9)),
        (32, "la la"),
        (33, "la la"),
    ]
    items.append((34, generate_text("long", 60_000)[-90:]))
    marked_df = mark_contamination(
        table(spark, rows), table(spark, items, ITEMS), window=5
    )
    actual = [
        row[:-1] for row in findings(marked_df, "n_words", "n_hit", "item_ids", "spans")
    ]
    assert_rows_equal(
        actual, [(*row, *reference_contamination(row[1], items, 5)) for row in rows]
    )


def test_spans_are_merged_within_document_boundaries(spark):
    rows = [(1, "😀 é, A b-C d. e. A b c!"), (2, "x a b"), (3, "c x"), (4, None)]
    docs_df = table(spark, rows).coalesce(1)
    items_df = spark.createDataFrame([(1, "a b c d")], ITEMS)
    assert_rows_equal(
        findings(remove_contaminated_spans(docs_df, items_df, window=3)),
        [(1, "😀 é, . e. !"), *rows[1:]],
    )
    assert_rows_equal(
        findings(drop_contaminated(docs_df, items_df, window=3)), rows[1:]
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])]
)
def test_empty_corpus_or_benchmark_has_no_matches(spark, rows, items):
    assert (
        findings(
            drop_contaminated(table(spark, rows), spark.createDataFrame(items, ITEMS))
        )
        == rows
    )
