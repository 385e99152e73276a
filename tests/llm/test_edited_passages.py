"""Test approximate passage matching against a brute-force pairwise comparison. All texts are synthetic."""

import random
from collections import defaultdict
from functools import cache
from itertools import combinations

import numpy as np
import pytest

from tests.helpers import rows_of
from tests.llm.corpus import generate_text, table
from wayweave.llm.passages import MatchConfig, find_repeated_passages
from wayweave.llm.seeds import find_edit_tolerant_seeds
from wayweave.session import run_concurrently


def brute_force_matched_words(target, source):
    """Return target positions in spans of 50+ words that match the source with at most 20% edits and an exact trigram at each end."""
    positions, trigram_starts = set(), {}
    for y in range(len(source) - 2):
        trigram_starts.setdefault(tuple(source[y : y + 3]), []).append(y)
    for x in range(len(target) - 49):
        for y in trigram_starts.get(tuple(target[x : x + 3]), ()):
            a, b = target[x:], source[y:]
            row = [*range(len(b) + 1)]
            for i, target_word in enumerate(a, 1):
                previous_row, row = row, [i]
                for j, source_word in enumerate(b, 1):
                    row.append(
                        min(
                            previous_row[j - 1] + (target_word != source_word),
                            previous_row[j] + 1,
                            row[-1] + 1,
                        )
                    )
                    if i >= 50 and 5 * row[j] <= i and a[i - 3 : i] == b[j - 3 : j]:
                        positions.update(range(x, x + i))
    return positions


def make_texts_with_common_lines():
    rng = random.Random(0)
    lines = [generate_text(f"line {n}", 30).split() for n in range(4)]
    # Every line, and even the span across the boundary of the first two, also occurs in earlier documents.
    parts = [
        *lines * 5,
        *[lines[0][-12:] + lines[1][:12]] * 3,
        lines[0] + lines[1],
        [*lines[0], "x", *lines[1]],
    ]
    for n in range(16):
        first, second = rng.sample(lines, 2)
        parts.append(
            [
                *first[: rng.randint(25, 30)],
                *generate_text(f"gap {n}", rng.randrange(9)).split(),
                *second,
            ]
        )
    return [
        [*generate_text(n, 5).split(), *words, *generate_text(-n - 0.5, 5).split()]
        for n, words in enumerate(parts)
    ]


def make_edited_copies():
    """Return passages keyed by edit interval, each followed by a copy with evenly spaced or random edits."""
    rng, texts = random.Random(1), defaultdict(list)
    for period in 20, 10, 8, 5:
        for trial in range(20):
            words = generate_text(f"{period} {trial}", 63).split()
            edit_positions = (
                range(period - 1, 60, period)
                if trial < 10
                else rng.sample(range(3, 60), 60 // period)
            )
            edited = [[word] for word in words]
            for pos in edit_positions:
                new_word = f"new-{period}-{trial}-{pos}"
                edited[pos] = (
                    [new_word]
                    if trial < 5
                    else rng.choice(
                        [[new_word], [], [words[pos], new_word], [words[pos]] * 2]
                    )
                )
            texts[period] += words, [word for segment in edited for word in segment]
    return texts


def make_templated_texts(n_texts):
    template = generate_text("form", 100).split()
    return [
        [f"{n}-{pos}" if pos % 7 == 3 else word for pos, word in enumerate(template)]
        for n in range(n_texts)
    ]


def assign_ids(first_id, texts):
    return [*enumerate(texts, first_id)]


CASES = {"common lines": assign_ids(0, make_texts_with_common_lines())} | {
    f"one edit in {period}": assign_ids(100 * period, texts)
    for period, texts in make_edited_copies().items()
}
TEMPLATED_DOCS = assign_ids(5000, make_templated_texts(400))
SMALL_VOCABULARY_DOCS = assign_ids(
    9000, (random.Random(seed).choices("abcd", k=20_000) for seed in (1, 2))
)


@pytest.fixture(scope="module")
def passages(cluster):
    """Return the exhaustive search results for `CASES` and the default search results for all texts."""
    spark = cluster()
    case_rows = [row for rows in CASES.values() for row in rows]

    def search(rows, config):
        return rows_of(
            find_repeated_passages(
                table(spark, [(doc_id, " ".join(words)) for doc_id, words in rows]),
                config,
            )
        )

    all_rows = [*case_rows, *TEMPLATED_DOCS, *SMALL_VOCABULARY_DOCS]
    return run_concurrently(
        spark,
        lambda: search(case_rows, MatchConfig(exhaustive=True)),
        lambda: search(all_rows, MatchConfig()),
    )


def get_matched_word_positions(passages, rows):
    doc_passages = (passage for passage in passages if passage.doc_id in dict(rows))
    return {
        (passage.doc_id, pos)
        for passage in doc_passages
        for pos in range(passage.start, passage.end)
    }


@cache
def repeated_words(case):
    pairs = combinations(CASES[case], 2)
    return {
        (doc_id, pos)
        for (_, source), (doc_id, target) in pairs
        for pos in brute_force_matched_words(target, source)
    }


@pytest.mark.parametrize("case", CASES)
def test_exhaustive_search_matches_brute_force(passages, case):
    assert len({doc_id for doc_id, _ in repeated_words(case)}) > (
        6 if case == "common lines" else 15
    )
    assert get_matched_word_positions(passages[0], CASES[case]) == repeated_words(case)


@pytest.mark.parametrize("case", CASES)
def test_default_search_has_high_recall_and_no_false_positives(passages, case):
    actual = get_matched_word_positions(passages[1], CASES[case])
    expected = repeated_words(case)
    assert actual <= expected and len(actual) >= 0.9 * len(expected)


def test_passage_of_common_lines_matches_document_containing_both(passages):
    assert all((24, 5, 66, 23, 5, 65, 1) in map(tuple, matches) for matches in passages)


def test_templated_documents_align_with_first_and_few_other_sources(passages):
    sources = [
        (passage.doc_id, passage.source_doc_id)
        for passage in passages[1]
        if passage.doc_id in dict(TEMPLATED_DOCS)
    ]
    assert {(doc_id, TEMPLATED_DOCS[0][0]) for doc_id, _ in TEMPLATED_DOCS[1:]} <= set(
        sources
    ) and len(sources) < 3 * len(TEMPLATED_DOCS)


def test_seed_count_is_bounded_for_small_vocabulary():
    codes = np.array([*map(ord, SMALL_VOCABULARY_DOCS[0][1])])
    seeds = find_edit_tolerant_seeds(
        codes, np.array([len(codes)]), np.ones(len(codes), dtype=bool)
    )
    assert all(0 < len(start) <= 4**4 for _, start, _, _ in seeds)
