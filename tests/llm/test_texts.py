import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import words_of
from wayweave.llm.arrays import RollingHash, bounded_slices
from wayweave.llm.spans import merge_ranges
from wayweave.llm.texts import TextBatch, WordBatch

TEXT_FRAGMENTS = st.sampled_from(
    [" ", "\n", "a", "A", "É", "\0", "\xa0", "abcdefgh", "😀"]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=12).map("".join), max_size=6
)


@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS)
def test_words_are_split_per_text_and_hashed_by_content(texts):
    batch = WordBatch(TextBatch(pa.array(["sliced off", *texts], pa.string())[1:]))
    words = batch.spellings().to_pylist()
    hashes = batch.hashes().tolist()
    assert [words[a:b] for a, b in zip(batch.offsets, batch.offsets[1:])] == [
        *map(words_of, texts)
    ]
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=20))
def test_rolling_hashes_match_iff_spans_are_equal(sequence):
    spans = [
        (start, end - start)
        for end in range(1, len(sequence) + 1)
        for start in range(end)
    ]
    hashes = RollingHash(np.array(sequence)).of(*np.array(spans).T).tolist()
    contents = [tuple(sequence[start : start + length]) for start, length in spans]
    assert len(set(contents)) == len(set(hashes)) == len(set(zip(contents, hashes)))


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6))))
def test_merged_ranges_preserve_coverage_without_overlap_or_adjacency(spans):
    starts, lengths = np.array(spans, dtype=int).reshape(-1, 2).T
    merged_starts, merged_ends = merge_ranges(starts, starts + lengths)
    assert {i for span in zip(merged_starts, merged_ends) for i in range(*span)} == {
        a + i for a, n in spans for i in range(n)
    }
    assert (merged_starts[1:] > merged_ends[:-1]).all()


def test_oversized_item_gets_its_own_slice():
    assert [*bounded_slices(np.array([2, 3, 9, 0, 5, 1]), 5)] == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]
