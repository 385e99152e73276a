"""Find and remove passages that are exact or near duplicates of text in an earlier document.

1. Join sampled word k-mers to their first occurrence (:mod:`~wayweave.llm.seeds`). Short seeds
   tolerate edits, and long seeds distinguish a passage from the common phrases it contains.
2. Chain the collinear matches of each document pair, with a gap penalty.
3. Fetch and align the words around each chain (:mod:`~wayweave.llm.chaining`).
4. The first document with a long seed may lack some words of a passage that later documents share.
   Join those windows again, using the hash of the full window as the join key.
5. Repeat the first three steps on the uncovered words, using seeds that tolerate dense edits and
   common lines, and a more thorough aligner.

Every exact duplicate window of ``min_words`` contains a long seed, so the first four steps find all of them. Each seed
is joined to only one occurrence, so the cost is linear no matter how many documents share a passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayweave.llm.arrays import (
    RollingHash,
    bounded_slices,
    mix64,
    lengths_to_offsets,
    lengths_to_group_ids,
    ranges,
    run_start_mask,
    runs,
)
from wayweave.llm.batches import (
    Columns,
    to_binary_array,
    rows_to_columns,
    map_batches,
    iter_row_tuples,
)
from wayweave.llm.bridges import find_candidate_pairs
from wayweave.llm.buckets import PACKED_SCHEMA, bucket_count, to_structured_array
from wayweave.llm.chaining import (
    Alignment,
    Match,
    align,
    find_all_alignments,
    find_collinear_chains,
    extend_to_maximal_matches,
    find_longest_alignments,
)
from wayweave.llm.documents import (
    KEY_TYPE,
    document_key,
    doc_id_from_key,
    keys_to_numpy,
    select_keyed_texts,
    split_by_bloom_filter,
    join_annotations,
)
from wayweave.llm.seeds import (
    ALONE,
    LINKED_WORDS,
    OCCURRENCE_DTYPE,
    pack_with_delegates,
    find_edit_tolerant_seeds,
    find_minimizers,
    map_anchors,
)
from wayweave.llm.spans import edit_texts, merge_ranges
from wayweave.llm.texts import BATCH_BYTES, TextBatch, WordBatch, iter_text_batches
from wayweave.operators.skew import salted_join
from wayweave.scratch import materialize, materialize_and_count, release
from wayweave.session import get_shuffle_partitions

_PASSAGES_SCHEMA = f"doc {KEY_TYPE}, source {KEY_TYPE}, start int, end int, source_start int, source_end int, n_edits int"
_CHAINS_SCHEMA = f"doc {KEY_TYPE}, source {KEY_TYPE}, start int, end int, source_start int, source_end int, matches binary"
# Low estimate of word size, including the trailing space. Only used for sizing.
_BYTES_PER_WORD = 5
# Edit-tolerant seeds are short and sparse. This per-word gap penalty lets two of them chain across a whole passage.
_SPARSE_GAP_COST = 0.02


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds and search settings for passage matching.

    A passage has at least ``min_words`` words, at most ``max_edit_rate`` edits per word and at most
    ``max_gap_edits`` edits between runs of three matching words. It starts and ends with such a run.
    One in every ``seed_window`` k-mers of ``seed_words`` words is a short seed. These find near duplicates cheaply.

    Exact duplicates are always found, and recall exceeds 90% for the shortest, most heavily edited passages. For full
    recall, enable the ``exhaustive`` final step (:mod:`~wayweave.llm.bridges`). It compares each span with all earlier
    documents that may contain it, which is quadratic in their number and only suitable for small corpora.
    """

    min_words: int = 50
    max_edit_rate: float = 0.2
    max_gap_edits: int = 12
    seed_words: int = 8
    seed_window: int = 8
    gap_cost: float = 0.1
    exhaustive: bool = False

    def __post_init__(self):
        if (
            not 0
            < self.seed_words
            <= self.seed_words + self.seed_window - 1
            <= self.min_words
            < 1024
        ):
            raise ValueError("seeds must fit into min_words, which must be below 1024")

    @property
    def long_seed_words(self) -> int:
        return self.min_words - self.min_words // 3

    @property
    def seeds(self) -> dict[int, int]:
        """The minimizer window size for each seed length."""
        return {
            self.seed_words: self.seed_window,
            self.long_seed_words: self.min_words - self.long_seed_words + 1,
        }


def find_repeated_passages(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id, start, end, source_doc_id, source_start, source_end, n_edits`` for each repeated passage.

    Positions are word offsets. Words are whitespace-delimited and compared after ASCII lowercasing.
    The source is a document with a lower id, or with the same id and different text. Passages in one
    document may overlap if their sources differ. Repeats within a document and rows that duplicate both
    id and text are not reported. Null, empty and short texts have no passages.
    """
    id_cols = doc_id_from_key("doc").alias("doc_id"), doc_id_from_key("source").alias(
        "source_doc_id"
    )
    return _find_passages(docs, matching).select(
        id_cols[0], "start", "end", id_cols[1], "source_start", "source_end", "n_edits"
    )


def remove_repeated_passages(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Remove the passages found by :func:`find_repeated_passages` from ``text``, keeping only the first occurrence.

    Adds ``n_removed_words``, the sorted ``source_doc_ids``, and ``shares_passage``, which is also true
    for source documents. Texts without passages, including nulls, are unchanged.
    """
    passages = _find_passages(docs, matching)
    merge_sql = "sum.n_words + greatest(span.end - greatest(span.start, sum.end), 0), greatest(span.end, sum.end)"
    union_length_sql = f"aggregate(spans, (0L AS n_words, 0 AS end), (sum, span) -> ({merge_sql})).n_words"
    spans_by_doc = passages.groupBy("doc").agg(
        F.expr("sort_array(collect_set((start, end))) AS spans"),
        F.sort_array(F.collect_set(doc_id_from_key("source"))).alias("source_doc_ids"),
    )
    doc_annotations = spans_by_doc.join(
        passages.selectExpr("source AS doc").distinct(), "doc", "full"
    )
    # Nest the spans in the ``n_removed_words`` output column for now, to avoid column name collisions.
    removal = F.struct("spans", F.expr(union_length_sql).alias("n_words")).alias(
        "n_removed_words"
    )
    doc_annotations = materialize(
        doc_annotations.select("doc", removal, "source_doc_ids")
    )
    candidates, unmatched = split_by_bloom_filter(docs, document_key(), doc_annotations)
    removal = F.col("n_removed_words")
    zero_count = F.lit(0).cast("bigint")
    empty_sources = F.array().cast("array<bigint>")
    deduplicated = join_annotations(candidates, doc_annotations).withColumns(
        {
            "text": edit_texts(F.col("text"), removal["spans"], _remove_word_spans),
            "n_removed_words": F.coalesce(removal["n_words"], zero_count),
            "source_doc_ids": F.coalesce("source_doc_ids", empty_sources),
            "shares_passage": removal.isNotNull(),
        }
    )
    default_cols = {
        "n_removed_words": zero_count,
        "source_doc_ids": empty_sources,
        "shares_passage": F.lit(False),
    }
    return deduplicated.unionByName(unmatched.withColumns(default_cols))


def _find_passages(docs: DataFrame, matching: MatchConfig) -> DataFrame:
    spark = docs.sparkSession
    texts = select_keyed_texts(docs)
    n_words = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) / _BYTES_PER_WORD
    n_buckets = bucket_count(
        spark, n_words * sum(2 / (window + 1) for window in matching.seeds.values())
    )
    seeds = map_batches(
        texts, partial(_seeds, matching=matching, n_buckets=n_buckets), PACKED_SCHEMA
    )
    chains = map_anchors(
        seeds, n_buckets, partial(_build_chains, matching=matching), _CHAINS_SCHEMA
    )
    chains, n_chains = materialize_and_count(chains)

    n_buckets = bucket_count(spark, n_chains * matching.min_words)
    align_batch = partial(_align_chains, matching=matching, n_buckets=n_buckets)
    aligned = materialize(
        map_batches(
            _attach_chain_words(chains, texts),
            align_batch,
            f"{_PASSAGES_SCHEMA}, {PACKED_SCHEMA}",
        )
    )
    windows = aligned.where("bucket IS NOT NULL").select("bucket", "records")
    exact_passages = map_anchors(
        windows, n_buckets, _find_exact_passages, _PASSAGES_SCHEMA
    )
    passages = materialize(
        exact_passages.union(
            aligned.where("bucket IS NULL").select(*exact_passages.columns)
        ).distinct()
    )
    release(chains, aligned)
    return _add_remaining_passages(passages, texts, n_words, matching)


def _add_remaining_passages(
    passages: DataFrame, texts: DataFrame, n_words: float, matching: MatchConfig
) -> DataFrame:
    """Add near-duplicate passages that contain a word not covered by ``passages``, each with its earliest source."""
    covered_spans = passages.groupBy("doc").agg(
        F.expr("collect_set((start, end)) AS spans")
    )
    candidates, unmatched = (
        _encode_texts(df).withColumnRenamed("holder", "doc")
        for df in split_by_bloom_filter(texts, F.col("doc"), passages)
    )
    encoded = candidates.join(covered_spans, "doc", "left").unionByName(
        unmatched, allowMissingColumns=True
    )
    if matching.exhaustive:
        pairs = find_candidate_pairs(
            encoded,
            n_words,
            matching.min_words,
            matching.max_edit_rate,
            matching.max_gap_edits,
        )
        pairs_with_words = _attach_chain_words(
            pairs.withColumn("matches", F.lit(b"")), texts
        )
        pairs_with_words = pairs_with_words.repartition(
            get_shuffle_partitions(texts.sparkSession), "doc", "source"
        )
    else:
        n_buckets = bucket_count(texts.sparkSession, n_words / 2)
        seeds = map_batches(
            encoded,
            partial(_extract_uncovered_seeds, n_buckets=n_buckets),
            PACKED_SCHEMA,
        )
        pairs = materialize(
            map_anchors(
                seeds,
                n_buckets,
                partial(_build_sparse_chains, matching=matching),
                _CHAINS_SCHEMA,
            )
        )
        pairs_with_words = _attach_chain_words(pairs, texts)
    fuzzy_passages = map_batches(
        pairs_with_words,
        partial(_find_fuzzy_passages, matching=matching),
        _PASSAGES_SCHEMA,
    )
    first_source = F.min(
        F.struct("source", "source_start", "source_end", "n_edits")
    ).alias("first")
    fuzzy_passages = (
        fuzzy_passages.groupBy("doc", "start", "end")
        .agg(first_source)
        .select("doc", "start", "end", "first.*")
    )
    # A passage's first uncovered word is either at its start or immediately after a covered span.
    is_uncovered_sql = "at >= start AND at < end AND NOT exists(spans, span -> at >= span.start AND at < span.end)"
    adds_words_sql = f"spans IS NULL OR exists(array_append(spans.end, start), at -> {is_uncovered_sql})"
    all_passages = materialize(
        passages.unionByName(
            fuzzy_passages.join(covered_spans, "doc", "left")
            .where(adds_words_sql)
            .drop("spans")
        )
    )
    release(passages, pairs)
    return all_passages


def _find_fuzzy_passages(
    batch: pa.RecordBatch, matching: MatchConfig
) -> Iterator[Columns]:
    thresholds = (matching.min_words, matching.max_edit_rate, matching.max_gap_edits)
    passages = []
    columns = batch.select(
        ["start", "source_start", "matches", "words", "source_words"]
    )
    for row, (x, y, *buffers) in enumerate(iter_row_tuples([columns])):
        chain, words, source_words = (
            memoryview(buffer).cast("i").tolist() for buffer in buffers
        )
        matches = extend_to_maximal_matches(
            words, source_words, [*map(Match, chain[::3], chain[1::3], chain[2::3])]
        )
        for alignment in (
            find_longest_alignments(words, source_words, matches, *thresholds[1:])
            if matches
            else find_all_alignments(words, source_words, *thresholds)
        ):
            if alignment.end - alignment.start >= matching.min_words:
                passages.append((row, *map(sum, zip(alignment, (x, x, y, y, 0)))))
    passage_cols = rows_to_columns(passages, "row", *Alignment._fields)
    yield {
        name: batch[name].take(pa.array(passage_cols["row"], pa.int64()))
        for name in ("doc", "source")
    } | passage_cols


def _hash_words(words: WordBatch) -> np.ndarray:
    """Hash each word to 32 bits, which is enough because a false match also requires all surrounding words to match."""
    return words.hashes().astype("<u4")


def _seeds(
    batch: pa.RecordBatch, matching: MatchConfig, n_buckets: int
) -> Iterator[Columns]:
    for rows, texts in iter_text_batches(batch["text"]):
        words = WordBatch(texts)
        is_long_enough = words.counts >= matching.min_words * (
            1 - matching.max_edit_rate
        )
        hashes = RollingHash(_hash_words(words))
        keys = keys_to_numpy(batch["doc"][rows])
        occurrences = []
        for k, window in matching.seeds.items():
            eligible = np.flatnonzero(is_long_enough & (words.counts >= k + window - 1))
            text_idx, start, seed = find_minimizers(
                hashes, words.offsets[eligible], words.counts[eligible], k, window
            )
            doc = keys.take(eligible[text_idx])
            occurrences.append(
                to_structured_array(
                    OCCURRENCE_DTYPE,
                    seed=seed,
                    doc=doc,
                    start=start,
                    length=k,
                    role=ALONE,
                )
            )
        yield pack_with_delegates(np.concatenate(occurrences), n_buckets)


def _extract_uncovered_seeds(
    batch: pa.RecordBatch, n_buckets: int
) -> Iterator[Columns]:
    n_words = pc.binary_length(batch["codes"]).to_numpy().astype(np.int64) // 4
    for rows in bounded_slices(n_words, BATCH_BYTES // _BYTES_PER_WORD):
        docs, offsets = batch[rows], lengths_to_offsets(n_words[rows])
        doc_starts = np.repeat(offsets[:-1], docs["spans"].value_lengths().fill_null(0))
        starts, ends = merge_ranges(
            *(
                doc_starts + bounds.to_numpy()
                for bounds in docs["spans"].flatten().flatten()
            )
        )
        is_uncovered = np.ones(offsets[-1], dtype=bool)
        is_uncovered[ranges(starts, ends - starts)] = False
        word_hashes, keys = np.frombuffer(
            b"".join(docs["codes"].to_pylist()), dtype="<u4"
        ), keys_to_numpy(docs["doc"])
        occurrences = [
            to_structured_array(
                OCCURRENCE_DTYPE,
                seed=seed,
                doc=keys.take(text_idx),
                start=start,
                length=length,
                role=ALONE,
            )
            for text_idx, start, seed, length in find_edit_tolerant_seeds(
                word_hashes, n_words[rows], is_uncovered
            )
        ]
        yield pack_with_delegates(np.concatenate(occurrences), n_buckets)


def _merge_anchors(anchors: np.ndarray) -> tuple[Columns, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent anchors on the same diagonal.

    Returns the document and source keys, the document pair id and ``(x, y, length)`` for each merged match.
    """
    doc, source = anchors["doc"], anchors["source"]
    x, y, length = (
        anchors[name].astype(np.int64) for name in ("start", "source_start", "length")
    )
    pair_ids = doc["id"], doc["variant"], source["id"], source["variant"]
    order = np.lexsort((x - y, *reversed(pair_ids)))
    pair_ids = np.cumsum(run_start_mask(*(part[order] for part in pair_ids)))
    diagonal_starts, n_anchors = runs(pair_ids, (x - y)[order])
    starts = lengths_to_group_ids(n_anchors) << 32 | x[order]
    starts, ends = merge_ranges(starts, starts + length[order])
    anchor_idx = diagonal_starts[starts >> 32]
    start = starts & (1 << 32) - 1
    matches = np.column_stack(
        [start, start - (x - y)[order[anchor_idx]], ends - starts]
    )
    return (
        {"doc": doc.take(order[anchor_idx]), "source": source.take(order[anchor_idx])},
        pair_ids[anchor_idx],
        matches,
    )


def _build_chains(anchors: np.ndarray, matching: MatchConfig) -> Iterator[Columns]:
    """Yield the chains that are long enough to be part of a passage, each with the word ranges to align."""
    # Within a single document, keep only long seeds: they are needed to find unresolved windows.
    is_relevant = (anchors["doc"] != anchors["source"]) | (
        anchors["length"] == matching.long_seed_words
    )
    keys, pair_ids, matches = _merge_anchors(anchors.compress(is_relevant))
    pair_starts, n_matches = runs(pair_ids)
    extent = np.maximum.reduceat(
        matches[:, 0] + matches[:, 2], pair_starts
    ) - np.minimum.reduceat(matches[:, 0], pair_starts)
    min_extent = matching.min_words // 3
    chains = [
        (start, chain)
        for start, count in np.column_stack([pair_starts, n_matches])[
            extent >= min_extent
        ].tolist()
        for chain in find_collinear_chains(
            [*map(Match._make, matches[start : start + count].tolist())],
            matching.gap_cost,
        )
        if chain[-1].x + chain[-1].length - chain[0].x >= min_extent
    ]
    yield _build_chain_rows(keys, chains, matching)


def _build_sparse_chains(
    anchors: np.ndarray, matching: MatchConfig
) -> Iterator[Columns]:
    """Build chains like :func:`_build_chains`, but from edit-tolerant seeds.

    A single short seed may match by chance, so a chain needs two collinear matches unless its
    document pair shares a linked seed.
    """

    def hash_pairs(keys: Columns) -> np.ndarray:
        return mix64(keys["doc"]["id"] ^ keys["doc"]["variant"]) + keys["source"][
            "variant"
        ].view(np.uint64)

    anchors = anchors.compress(anchors["doc"] != anchors["source"])
    keys, pair_ids, matches = _merge_anchors(anchors)
    pair_starts, n_matches = runs(pair_ids)
    has_linked_seed = pd.Index(hash_pairs(keys)[pair_starts]).isin(
        hash_pairs(anchors)[anchors["length"] == LINKED_WORDS]
    )
    min_matches = 2 - has_linked_seed
    chains = [
        (start, chain)
        for start, count, n_required in np.column_stack(
            [pair_starts, n_matches, min_matches]
        )[n_matches >= min_matches].tolist()
        for chain in find_collinear_chains(
            [*map(Match._make, matches[start : start + count].tolist())],
            _SPARSE_GAP_COST,
        )
        if len(chain) >= n_required
    ]
    yield _build_chain_rows(keys, chains, matching)


def _build_chain_rows(
    keys: Columns, chains: list[tuple[int, list[Match]]], matching: MatchConfig
) -> Columns:
    """Build one row per chain, with its document pair from ``keys`` and the word ranges to align."""
    key_idx = np.array([start for start, _ in chains], dtype=np.int64)
    offsets = lengths_to_offsets(
        np.array([len(chain) for _, chain in chains], dtype=np.int64)
    )
    matches = np.array(
        [match for _, chain in chains for match in chain], dtype="<i4"
    ).reshape(-1, 3)
    first_match = matches[offsets[:-1]]
    last_match = matches[offsets[1:] - 1]
    starts = np.maximum(first_match[:, :2] - matching.min_words, 0)
    ends = last_match[:, :2] + last_match[:, 2:] + matching.min_words
    matches[:, :2] -= np.repeat(starts, np.diff(offsets), axis=0)
    return {name: values.take(key_idx) for name, values in keys.items()} | {
        **dict(
            zip(("start", "source_start", "end", "source_end"), (*starts.T, *ends.T))
        ),
        "matches": to_binary_array(3 * offsets, matches.ravel()),
    }


def _encode_texts(texts: DataFrame) -> DataFrame:
    def encode_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for rows, text_batch in iter_text_batches(batch["text"]):
            words = WordBatch(text_batch)
            yield {
                "holder": batch["doc"][rows],
                "codes": to_binary_array(words.offsets, _hash_words(words)),
            }

    return map_batches(texts, encode_batch, f"holder {KEY_TYPE}, codes binary")


def _attach_chain_words(chains: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the ``words`` and ``source_words`` in each chain's ranges. Only texts referenced by a chain are shuffled."""
    word_ranges = chains.selectExpr(
        "(doc, source, start, source_start, matches) AS chain",
        "stack(2, false, doc, start, end, true, source, source_start, source_end) AS (is_source, holder, low, high)",
    )
    referenced_texts = split_by_bloom_filter(
        texts, F.col("doc"), word_ranges.selectExpr("holder AS doc")
    )[0]
    # Salt the join to handle skew: the first document with a common passage is the source for all the others.
    joined = salted_join(
        word_ranges, _encode_texts(referenced_texts), "holder", "chain"
    )
    words_sql = "substring(codes, 4 * low + 1, 4 * (high - low))"
    return (
        joined.selectExpr(
            "chain", "xxhash64(chain) AS lot", "is_source", f"{words_sql} AS words"
        )
        .repartition("lot")
        .groupBy("lot", "chain")
        .agg(
            F.expr("max(words) FILTER (WHERE NOT is_source) a"),
            F.expr("max(words) FILTER (WHERE is_source) b"),
        )
        .selectExpr(
            "chain.*",
            "chain.doc = chain.source AS is_own",
            "a AS words",
            "b AS source_words",
        )
    )


def _align_chains(
    batch: pa.RecordBatch, matching: MatchConfig, n_buckets: int
) -> Iterator[Columns]:
    """Align chains, yielding passage rows and packed occurrences of the windows that remain unresolved."""
    for rows in bounded_slices(
        pc.binary_length(batch["words"]).to_numpy(), BATCH_BYTES
    ):
        chains, passages, unresolved = batch[rows], [], []
        columns = chains.select(
            ["start", "source_start", "is_own", "matches", "words", "source_words"]
        )
        for row, (x, y, is_self_match, *buffers) in enumerate(
            iter_row_tuples([columns])
        ):
            chain, words, source_words = (
                memoryview(buffer).cast("i") for buffer in buffers
            )
            matches = extend_to_maximal_matches(
                words, source_words, [*map(Match, chain[::3], chain[1::3], chain[2::3])]
            )
            unresolved += (
                (row, *start_range)
                for match in matches
                for start_range in _find_unresolved_ranges(match, matching)
            )
            for aligned in (
                ()
                if is_self_match
                else align(
                    words,
                    source_words,
                    matches,
                    matching.max_edit_rate,
                    matching.max_gap_edits,
                )
            ):
                if aligned.end - aligned.start >= matching.min_words:
                    passages.append((row, *map(sum, zip(aligned, (x, x, y, y, 0)))))

        aligned = rows_to_columns(passages, "row", *Alignment._fields)
        yield {
            name: chains[name].take(pa.array(aligned["row"], pa.int64()))
            for name in ("doc", "source")
        } | aligned
        start_ranges = np.array(unresolved, dtype=np.int64).reshape(-1, 3).T
        yield pack_with_delegates(
            _windows(chains, *start_ranges, matching.min_words), n_buckets
        )


def _find_unresolved_ranges(
    match: Match, matching: MatchConfig
) -> Iterator[tuple[int, int]]:
    """Yield start offset ranges of windows that may contain a long seed of a maximal match but extend past the match."""
    if match.length >= matching.long_seed_words:
        after_end = match.x + match.length + 1
        yield match.x + matching.long_seed_words - matching.min_words, match.x
        yield max(
            after_end - matching.min_words, match.x
        ), after_end - matching.long_seed_words


def _windows(
    chains: pa.RecordBatch,
    row: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    length: int,
) -> np.ndarray:
    """Return occurrence records for the windows that start in ``[low, high)`` and fit in the words of chain ``row``."""
    n_words = pc.binary_length(chains["words"]).to_numpy() // 4
    low = np.maximum(low, 0)
    n_windows = np.maximum(np.minimum(high, n_words[row] - length + 1) - low, 0)
    row = np.repeat(row, n_windows)
    start = ranges(low, n_windows)
    hashes = RollingHash(
        np.frombuffer(b"".join(chains["words"].to_pylist()), dtype="<u4")
    )
    seed = hashes.of(lengths_to_offsets(n_words)[row] + start, length)
    doc = keys_to_numpy(chains["doc"]).take(row)
    start += chains["start"].to_numpy()[row]
    return to_structured_array(
        OCCURRENCE_DTYPE, seed=seed, doc=doc, start=start, length=length, role=ALONE
    )


def _find_exact_passages(anchors: np.ndarray) -> Iterator[Columns]:
    keys, _, matches = _merge_anchors(
        anchors.compress(anchors["doc"] != anchors["source"])
    )
    x, y, length = matches.T
    yield keys | dict(
        zip(Alignment._fields, (x, x + length, y, y + length, np.zeros_like(x)))
    )


def _remove_word_spans(text: str, spans: list[dict]) -> str:
    """Remove each word span and its trailing whitespace from ``text``."""
    texts = TextBatch(pa.array([text]))
    byte_offsets = np.append(WordBatch(texts).starts, len(texts.data))
    starts, ends = merge_ranges(
        *(byte_offsets[[span[name] for span in spans]] for name in ("start", "end"))
    )
    return np.delete(texts.data, ranges(starts, ends - starts)).tobytes().decode()
