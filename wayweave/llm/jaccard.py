"""An exact Jaccard similarity self-join on word shingles that exploits set relations (based on Wang et al. 2017).

Identical shingle sets are deduplicated for the join. :mod:`~wayweave.llm.set_index` skips posting list blocks
to find candidate pairs of set families, and :mod:`~wayweave.llm.set_answers` derives the matches of a family's
sets from those of one member. There is no cap on posting list length, family size or matches per set.

Shingles are compared by 64-bit hashes. Sets are distinguished by 128-bit digests, but only the half used as
the set id is carried through the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayweave.llm.arrays import runs
from wayweave.llm.batches import (
    Columns,
    to_binary_array,
    map_partitions,
    with_text_columns,
)
from wayweave.llm.documents import (
    KEY_TYPE,
    doc_id_from_key,
    select_keyed_texts,
    keep_representatives,
    split_by_bloom_filter,
    join_annotations,
)
from wayweave.llm.set_answers import compare_groups
from wayweave.llm.set_index import (
    TokenOrder,
    find_candidate_family_pairs,
    build_prefix_index,
)
from wayweave.llm.shingles import ShingleSets
from wayweave.llm.texts import TextBatch, iter_text_batches
from wayweave.operators.graph.components import connected_components
from wayweave.operators.skew import salted_join
from wayweave.scratch import (
    materialize,
    materialize_and_count,
    materialize_and_aggregate,
    release,
)
from wayweave.session import run_concurrently

# A token is hot if it occurs in at least ``_HOT_ROWS`` rows within a window of ``_TALLIED_TOKENS`` consecutive tokens.
# At most ``_HOT_TOKENS`` tokens are treated as hot.
_HOT_ROWS = 16
_TALLIED_TOKENS = 4 << 20
_HOT_TOKENS = 200_000
# In a large corpus a token can be rare in every window and still cause skew, so it is also hot if it occurs at least
# ``_HOT_SAMPLES`` times in a 1-in-``_SAMPLE_EVERY`` sample. The choice of hot tokens does not affect the join result.
_SAMPLE_EVERY, _HOT_SAMPLES = 1021, 8
_SCAN_SCHEMA = f"doc {KEY_TYPE}, set bigint, second_half bigint, size bigint, token bigint, n_rows bigint"


def mark_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest id in the document's connected component.

    Two documents are connected if the Jaccard similarity of their ``width``-word shingle sets is at least
    ``threshold``. Text is split on whitespace and ASCII letters are lowercased. A text with fewer than ``width``
    words is a single shingle; a null text or one with no words has no shingles and matches nothing. Documents
    with a null id are matched normally, and ``component_id`` is null only if every id in the component is null.
    """
    return join_annotations(
        docs,
        _groups(docs, width, threshold).select("doc", "n_shingles", "component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep exactly one row, with the smallest id, from each component found by :func:`mark_near_duplicates`."""
    return keep_representatives(docs, _groups(docs, width, threshold))


def find_similar_pairs(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets (``source < target``, ``jaccard``), and ``docs`` with ``set_id``.

    A group of n near duplicates produces O(n²) pairs. If only the groups are needed, use
    :func:`mark_near_duplicates`, which avoids enumerating the pairs.
    """
    similarity_join = _SimilarityJoin(docs, width, threshold)
    edges = compare_groups(
        similarity_join.members,
        similarity_join.pairs,
        similarity_join.threshold,
        spanning=False,
    )[0]
    edges = edges.selectExpr(
        "least(source, target) AS source",
        "greatest(source, target) AS target",
        "jaccard",
    )
    return edges, join_annotations(
        docs,
        similarity_join.sets.selectExpr(
            "doc", "IF(size > 0, set, NULL) AS set_id"
        ).distinct(),
    )


class _SimilarityJoin:
    """Join inputs: ``sets`` (``doc, set, size``), candidate family ``pairs``, and their ``members`` with tokens."""

    def __init__(self, docs: DataFrame, width: int, threshold: float):
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        if width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )
        texts = select_keyed_texts(docs)
        scan = map_partitions(texts, partial(_scan, width=width), _SCAN_SCHEMA)
        scan, n_tokens = materialize_and_aggregate(scan, "sum(size)")
        hot_counts, colliding_ids = run_concurrently(
            docs.sparkSession,
            partial(_estimate_hot_token_counts, scan),
            partial(_find_colliding_ids, scan),
        )
        set_id = F.when(
            F.col("set").isin(colliding_ids), F.col("second_half")
        ).otherwise(F.col("set"))
        self.sets = scan.where("set IS NOT NULL").select(
            "doc", set_id.alias("set"), "size"
        )

        entries = build_prefix_index(
            texts.select("text"),
            width,
            TokenOrder(self.threshold, hot_counts),
            n_tokens or 0,
            colliding_ids,
        )
        entries, n_entries = materialize_and_count(entries)
        families = materialize(
            entries.selectExpr("family AS group", "set", "size").distinct()
        )
        self_pairs = (
            families.groupBy("group")
            .count()
            .where("count > 1")
            .select("group", "group")
        )
        self.pairs = materialize(
            find_candidate_family_pairs(entries, n_entries, self.threshold).union(
                self_pairs
            )
        )
        release(entries)

        def compute_tokens(text_batch: TextBatch) -> Iterator[Columns]:
            sets = ShingleSets(text_batch, width)
            yield {"tokens": to_binary_array(sets.offsets, sets.tokens)}

        candidate_groups = self.pairs.selectExpr(
            "explode(array(left, right)) AS group"
        ).distinct()
        representatives = self.sets.groupBy("set").agg(F.min("doc").alias("doc"))
        candidate_docs = materialize(
            families.join(candidate_groups, "group").join(representatives, "set")
        )
        members = (
            split_by_bloom_filter(texts, F.col("doc"), candidate_docs)[0]
            .join(candidate_docs, "doc")
            .dropDuplicates(["doc"])
        )
        members = with_text_columns(members, compute_tokens, "tokens binary")
        self.members = materialize(members.select("group", "set", "size", "tokens"))


def _scan(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[Columns]:
    """Emit a row for each document's set, each sampled token, and each hot token per window of the partition."""
    buffer = np.empty(_TALLIED_TOKENS, dtype=np.int64)
    n_buffered = 0
    for batch in batches:
        for rows, texts in iter_text_batches(batch["text"]):
            sets = ShingleSets(texts, width)
            yield {
                "doc": batch["doc"][rows],
                "set": sets.ids,
                "second_half": sets.second_halves(),
                "size": sets.sizes,
            }
            yield {
                "token": sets.tokens[
                    sets.ids.sum() % _SAMPLE_EVERY :: _SAMPLE_EVERY
                ].astype(np.int64)
            }
            for start in range(0, len(sets.tokens), len(buffer)):
                tokens = sets.tokens[start : start + len(buffer)].view(np.int64)
                if n_buffered + len(tokens) > len(buffer):
                    yield _find_hot_tokens(buffer[:n_buffered])
                    n_buffered = 0
                buffer[n_buffered : n_buffered + len(tokens)] = tokens
                n_buffered += len(tokens)
    yield _find_hot_tokens(buffer[:n_buffered])


def _find_hot_tokens(tokens: np.ndarray) -> Columns:
    tokens.sort()
    shifted = tokens[_HOT_ROWS - 1 :]
    hot_tokens = shifted[shifted == tokens[: len(shifted)]]
    run_starts, run_lengths = runs(hot_tokens)
    return {"token": hot_tokens[run_starts], "n_rows": run_lengths + _HOT_ROWS - 1}


def _estimate_hot_token_counts(scan: DataFrame) -> pd.Series:
    """Estimate the number of rows that contain each hot token."""
    hot_counts = (
        scan.where("token IS NOT NULL")
        .groupBy("token")
        .agg(
            F.expr("sum(n_rows) AS n_tallied"),
            F.expr("count_if(n_rows IS NULL) AS n_sampled"),
        )
        .selectExpr(
            "*",
            f"IF(n_sampled >= {_HOT_SAMPLES}, n_sampled * {_SAMPLE_EVERY}, NULL) AS n_estimated",
        )
        .selectExpr("token", "greatest(n_tallied, n_estimated) AS n_rows")
        .where("n_rows IS NOT NULL")
    )
    return (
        hot_counts.orderBy(F.desc("n_rows"), "token")
        .limit(_HOT_TOKENS)
        .toArrow()
        .to_pandas()
        .set_index("token")["n_rows"]
    )


def _find_colliding_ids(scan: DataFrame) -> list[int]:
    """Find set ids (first halves) shared by distinct digests: about n² / 2**65 for n sets, or 27,000 for a trillion."""
    collision_flags = (
        scan.where("set IS NOT NULL")
        .groupBy("set")
        .agg(F.expr("min(second_half) != max(second_half) AS clashes"))
    )
    return [row.set for row in collision_flags.where("clashes").collect()]


def _groups(docs: DataFrame, width: int, threshold: float) -> DataFrame:
    """Return ``doc, n_rows, n_shingles`` with each group's representative (``keeper``) and ``component_id``."""
    similarity_join = _SimilarityJoin(docs, width, threshold)
    sets = similarity_join.sets.groupBy("doc", "set", "size").agg(
        F.count("*").alias("n_rows")
    )
    sets = salted_join(
        sets, _cluster_similar_sets(similarity_join), "set", "doc", "left"
    )
    labelled = materialize(
        sets.selectExpr(
            "doc", "n_rows", "size AS n_shingles", "coalesce(island, set) AS island"
        )
    )
    release(similarity_join.members)
    min_doc = F.min(F.struct(doc_id_from_key("doc").isNull(), "doc"))["doc"].alias(
        "keeper"
    )
    representatives = (
        labelled.where("n_shingles > 0")
        .groupBy("island")
        .agg(min_doc, F.count("*").alias("n_docs"))
    )
    grouped = salted_join(
        labelled,
        materialize(representatives.where("n_docs > 1")),
        "island",
        "doc",
        "left",
    )
    return grouped.withColumn("keeper", F.coalesce("keeper", "doc")).withColumn(
        "component_id", doc_id_from_key("keeper")
    )


def _cluster_similar_sets(similarity_join: _SimilarityJoin) -> DataFrame:
    """Return the connected component (``set, island``) of each set with at least one match.

    The first pass compares adjacent slices, which connects nearly all of a large family into one component, its
    *core*. Comparing already connected sets is redundant, so the second pass skips pairs within the same core.
    """
    edges, pending_pairs, n_pending = compare_groups(
        similarity_join.members,
        similarity_join.pairs,
        similarity_join.threshold,
        spanning=True,
        neighbours_only=True,
    )
    components = _compute_components(edges)
    if not n_pending:
        return components

    pending_groups = pending_pairs.selectExpr(
        "explode(array(left, right)) AS group"
    ).distinct()
    members = salted_join(similarity_join.members, pending_groups, "group", "set").join(
        components, "set", "left"
    )
    component_sizes = (
        members.where("island IS NOT NULL").groupBy("group", "island").count()
    )
    cores = materialize(
        component_sizes.groupBy("group").agg(
            F.expr("max(struct(count, island)).island AS core")
        )
    )
    members = materialize(
        salted_join(members, cores, "group", "set", "left")
        .withColumn("core", F.expr("IF(island = core, core, NULL)"))
        .selectExpr(
            "group AS family",
            "core",
            "xxhash64(group, core IS NULL) AS group",
            "set",
            "size",
            "tokens",
        )
    )
    subgroups = members.select("family", "core", "group").distinct()
    pairs = (
        pending_pairs.toDF("left_family", "right_family")
        .join(subgroups.toDF("left_family", "left_core", "left"), "left_family")
        .join(subgroups.toDF("right_family", "right_core", "right"), "right_family")
        .where(
            "coalesce(left_core != right_core, true) AND (left_family != right_family OR left <= right)"
        )
    )
    new_edges = compare_groups(
        members, pairs.select("left", "right"), similarity_join.threshold, spanning=True
    )[0]
    components = _compute_components(
        new_edges.select("source", "target").union(components)
    )
    release(members)
    return components


def _compute_components(similar_pairs: DataFrame) -> DataFrame:
    edges = similar_pairs.selectExpr(
        "source", "target", "least(source, target) AS place"
    )
    return materialize(connected_components(edges).toDF("set", "island"))
