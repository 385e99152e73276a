import random
from fractions import Fraction
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_rows_equal, rows_of
from tests.llm.corpus import (
    replace_random_words,
    findings,
    make_edge_case_documents,
    generate_text,
    table,
    words_of,
)
from tests.model import graphs
from wayweave.llm import jaccard, set_index
from wayweave.llm.batches import map_partitions
from wayweave.llm.documents import select_keyed_texts
from wayweave.llm.jaccard import (
    drop_near_duplicates,
    mark_near_duplicates,
    find_similar_pairs,
)
from wayweave.llm.set_answers import TILE_SETS, compute_intersection_sizes
from wayweave.llm.shingles import ShingleSets
from wayweave.session import HOT_KEY_ROWS, run_concurrently

SMALL_LIMITS = {TILE_SETS: 8, set_index.LIST_ENTRIES: 4, HOT_KEY_ROWS: 30}


def generate_corpus():
    """Generate large groups of exact and near duplicates, a chain of cumulative edits, and small-vocabulary texts."""
    high_similarity_base = generate_text("close", 200)
    low_similarity_base = generate_text("loose", 120)
    chain = [generate_text("chain", 100)]
    for step in range(40):
        chain.append(replace_random_words(chain[-1], step, 1))
    texts = [
        *(replace_random_words(high_similarity_base, i, i % 4) for i in range(150)),
        *(
            replace_random_words(low_similarity_base, i, 1 + i % 2)
            + " "
            + generate_text(i, i % 3)
            for i in range(60)
        ),
        *(" ".join(high_similarity_base.split()[:n]) for n in range(20, 200, 7)),
        *(generate_text(i, 2 + i % 25, vocabulary=2 + i % 9) for i in range(150)),
        *chain,
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *make_edge_case_documents()]


ROWS = generate_corpus()


def shingles(text, width):
    words = words_of(text)
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def links(sets, threshold):
    overlaps = (
        (a, b, len(a & b)) for a, b in combinations(set(sets) - {frozenset()}, 2)
    )
    return [
        (a, b, n / (len(a) + len(b) - n))
        for a, b, n in overlaps
        if Fraction(n, len(a) + len(b) - n) >= threshold
    ]


def groups(width, threshold):
    """Return each row with its shingle count and the representative row of its connected component."""
    sets = [shingles(text, width) for _, text in ROWS]
    set_ids = {members: i for i, members in enumerate(sets) if members}
    component_of = graphs.islands(
        (set_ids[a], set_ids[b]) for a, b, _ in links(sets, threshold)
    )
    labels = [
        component_of.get(set_ids.get(members, i), set_ids.get(members, i))
        for i, members in enumerate(sets)
    ]
    ranked = sorted(
        zip(labels, ROWS),
        key=lambda item: (item[1][0] is None, item[1][0] or 0),
        reverse=True,
    )
    return [
        (row, len(members), dict(ranked)[label])
        for row, members, label in zip(ROWS, sets, labels)
    ]


@pytest.fixture(scope="module")
def results(cluster):
    """Run the similarity joins under test concurrently, since each spends most of its time waiting."""

    def collect_marked_rows(rows):
        return findings(
            mark_near_duplicates(table(cluster(SMALL_LIMITS), rows), 3, 0.9),
            "n_shingles",
            "component_id",
        )

    def collect_pairs():
        pairs_df, members_df = find_similar_pairs(
            table(cluster(SMALL_LIMITS), ROWS), 1, 0.5
        )
        return rows_of(pairs_df), findings(members_df, "set_id")

    actions = {
        "marks": partial(collect_marked_rows, ROWS),
        "empty": partial(collect_marked_rows, []),
        "pairs": collect_pairs,
        "kept": lambda: findings(drop_near_duplicates(table(cluster(), ROWS))),
    }
    return dict(zip(actions, run_concurrently(cluster(), *actions.values())))


def test_groups_match_brute_force(results):
    assert_rows_equal(
        results["marks"],
        [
            (*row, size, representative[0])
            for row, size, representative in groups(3, Fraction(9, 10))
        ],
    )


def test_keeps_one_row_per_group(results):
    assert_rows_equal(
        results["kept"],
        {representative for _, _, representative in groups(5, Fraction(4, 5))},
    )


def test_each_similar_pair_of_distinct_sets_is_listed_once(results):
    pairs, members = results["pairs"]
    set_ids = {shingles(text, 1): set_id for _, text, set_id in members}
    assert set_ids[frozenset()] is None and len(set(set_ids.values())) == len(
        set_ids
    ) == len({row[2] for row in members})
    assert_rows_equal(
        pairs,
        [
            (*sorted((set_ids[a], set_ids[b])), similarity)
            for a, b, similarity in links(set_ids, Fraction(1, 2))
        ],
    )


def test_empty_input_has_no_groups(results):
    assert results["empty"] == []


@settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=1, max_size=7),
    st.integers(0, 6),
)
def test_pivot_based_intersection_sizes_are_exact(sets, n_left):
    left = np.arange(len(sets))[: n_left + 1]
    right = np.arange(len(sets))[n_left // 2 :]
    actual = compute_intersection_sizes(
        [np.array(sorted(members), dtype=np.uint64) for members in sets], left, right
    )
    assert actual.tolist() == [[len(sets[a] & sets[b]) for b in right] for a in left]


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(9, 10), Fraction(1)])
def test_block_skipping_matches_brute_force_positional_filter(threshold):
    rng, entries = random.Random(0), []
    for family in range(400):
        size = rng.randrange(1, 60)
        entries.append(
            (
                rng.randrange(5),
                family,
                size,
                size - rng.randint(0, int(size * (1 - threshold))),
            )
        )
    postings = pa.table([*map(list, zip(*entries))], ["list", "family", "size", "rest"])
    actual = {
        pair
        for columns in set_index._probe_posting_lists(postings, threshold)
        for pair in zip(*columns.values())
    }
    min_overlap_ratio = threshold / (1 + threshold)
    candidates = (
        (a, b)
        for a, b in combinations(entries, 2)
        if min(a[3], b[3]) >= min_overlap_ratio * (a[2] + b[2])
    )
    assert actual == {(a[1], b[1]) for a, b in candidates if a[0] == b[0]}


def test_locally_rare_but_globally_hot_shingle_does_not_skew_buckets(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "_TALLIED_TOKENS", 200)
    monkeypatch.setattr(jaccard, "_SAMPLE_EVERY", 13)
    texts = [
        generate_text(doc_id, 20) + " all rights reserved" * (doc_id % 5 == 0)
        for doc_id in range(2000)
    ]
    docs_df = select_keyed_texts(table(spark, [*enumerate(texts)]))
    scan_df = map_partitions(
        docs_df, partial(jaccard._scan, width=3), jaccard._SCAN_SCHEMA
    )
    assert scan_df.filter("n_rows IS NOT NULL").count() == 0
    hot_token_counts = jaccard._estimate_hot_token_counts(scan_df)
    assert len(hot_token_counts) == 1 and 200 < hot_token_counts.iloc[0] < 600

    token_order = set_index.TokenOrder(Fraction(1, 100), hot_token_counts)
    batch = pa.record_batch({"text": texts})
    (packed,) = set_index._emit_prefix_level_tokens(
        batch, 3, token_order, n_buckets=4000
    )
    assert (
        max(map(len, packed["records"].to_pylist()))
        < 50 * set_index._POSTING_DTYPE.itemsize
    )


def test_distinguishes_sets_when_digest_prefixes_collide(cluster, monkeypatch):
    class CollidingShingleSets(ShingleSets):
        def first_halves(self):
            return self.sizes.astype(np.int64)

    for module in (jaccard, set_index):
        monkeypatch.setattr(module, "ShingleSets", CollidingShingleSets)
    docs_df = table(cluster(), ROWS)
    assert jaccard._find_colliding_ids(
        map_partitions(
            select_keyed_texts(docs_df),
            partial(jaccard._scan, width=3),
            jaccard._SCAN_SCHEMA,
        )
    )
    actual = findings(
        mark_near_duplicates(docs_df, 3, 0.9), "n_shingles", "component_id"
    )
    assert_rows_equal(
        actual,
        [
            (*row, size, representative[0])
            for row, size, representative in groups(3, Fraction(9, 10))
        ],
    )
