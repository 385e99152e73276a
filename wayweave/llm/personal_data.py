"""Personal data detection by pattern bootstrapping (based on Brin 1998 and Agichtein and Gravano 2000).

E-mail addresses, IP addresses, card and phone numbers are recognized by their format and serve as
*seeds*. The words around a mention form lexical patterns, such as ``reach me _``. On the bipartite graph of
patterns and distinct instances, a pattern's trust score is derived from its instances, and an instance takes the
score of its best pattern. A few iterations discover identifiers that have no known format.

Each iteration joins only the mentions. The accepted patterns are then applied to all lines, where
any word may fill their slot. Texts are processed without a shuffle, and Python workers emit instances only as
keyed hashes. The key is generated per call and never stored.
"""

from __future__ import annotations

import hashlib
import secrets
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayweave.llm.arrays import group_sums
from wayweave.llm.batches import Columns, rows_to_columns, map_batches
from wayweave.llm.documents import KEY_TYPE, select_keyed_texts, join_annotations
from wayweave.llm.mentions import (
    DISCOVERED_KIND,
    SEED_KINDS,
    IDENTIFIER_MARKERS,
    Mention,
    find_mentions,
    find_plain_words,
    instance_cues,
    pattern_cues,
)
from wayweave.llm.spans import replace_spans
from wayweave.llm.texts import iter_text_batches, isin_bytes
from wayweave.operators.skew import salted_join
from wayweave.scratch import (
    materialize,
    materialize_and_count,
    materialize_result,
    release,
)

_MENTIONS_SCHEMA = f"doc {KEY_TYPE}, kind string, start bigint, end bigint, instance binary, patterns array<string>"
_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"
_BLOOM_FILTER_BYTES = 1 << 18


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for pattern bootstrapping.

    A pattern needs at least ``min_support`` trusted instances and a mean trust of at least ``min_confidence``.
    Each of the ``rounds`` expands one hop further from the seeds, which increases the risk of semantic drift.
    """

    rounds: int = 3
    min_support: int = 3
    min_confidence: float = 0.5


def mark_personal_data(
    docs: DataFrame,
    bootstrap: BootstrapConfig = BootstrapConfig(),
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Add ``spans`` of ``kind, start, end``, sorted by kind (email, ip, card, phone, identifier) and start.

    ``seeds`` may list additional known identifiers in an ``instance`` column, each a word or a sequence of digit
    groups. These and discovered candidates are marked wherever they occur. Plain words are ambiguous, so they
    are marked only in the slot of a pattern that still meets ``min_confidence`` with all its matches counted.
    Identifiers never overlap seed entities. Null and empty texts have no spans.
    Duplicate texts or rows add no evidence, because patterns and instances are deduplicated in the graph.
    Only span positions are retained in the shared scratch directory.
    """
    spans = materialize_result(
        partial(_find_spans, select_keyed_texts(docs), bootstrap, seeds)
    )
    return join_annotations(docs, spans).withColumn(
        "spans", F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Return ``text`` with each span replaced by its kind in angle brackets."""
    return replace_spans(text, spans, "<{kind}>")


def _find_spans(
    texts: DataFrame, bootstrap: BootstrapConfig, seeds: DataFrame | None
) -> DataFrame:
    """Return ``doc, spans`` for each text that contains personal data."""
    # An unkeyed hash of a card or phone number could be reversed by brute force.
    secret = secrets.token_bytes(16)
    mentions = map_batches(
        texts, partial(_extract_mentions, secret=secret), _MENTIONS_SCHEMA
    )
    if seeds:
        user_seeds = seeds.select("instance").dropna()
        word_mentions = _find_plain_word_mentions(
            texts, user_seeds, instance_cues, secret
        )
        user_seeds = map_batches(
            user_seeds,
            lambda batch: [_hash_instances(batch[0].to_pylist(), secret)],
            "instance binary",
        ).distinct()
        mentions = mentions.unionByName(
            salted_join(word_mentions, user_seeds, "instance", "doc")
        )
    mentions = materialize(mentions)
    seed_mentions = mentions.filter(F.col("kind").isin(*SEED_KINDS))
    instances = seed_mentions.select("instance")
    trusted, patterns = _bootstrap_patterns(
        mentions, instances.union(user_seeds) if seeds else instances, bootstrap
    )
    discovered = salted_join(
        mentions.filter(F.col("kind") == DISCOVERED_KIND), trusted, "instance", "doc"
    )

    kind_rank = F.array_position(F.lit([*SEED_KINDS, DISCOVERED_KIND]), F.col("kind"))
    sorted_spans = F.sort_array(
        F.collect_set(
            F.struct(kind_rank, F.struct("kind", "start", "end").alias("span"))
        )
    )
    pattern_matches = _extract_pattern_matches(
        texts, patterns, trusted, bootstrap, secret
    )
    detections = seed_mentions.unionByName(discovered.drop("trust")).unionByName(
        pattern_matches
    )
    return detections.groupBy("doc").agg(sorted_spans["span"].alias("spans"))


def _extract_mentions(batch: pa.RecordBatch, secret: bytes) -> Iterator[Columns]:
    for rows, texts in iter_text_batches(batch["text"]):
        candidate_rows = np.flatnonzero(
            group_sums(isin_bytes(texts.data, IDENTIFIER_MARKERS), texts.offsets)
        ).tolist()
        mentions = (
            (row, *mention)
            for row in candidate_rows
            for mention in find_mentions(texts.column[row].as_py())
        )
        yield _build_mention_columns(batch["doc"][rows], mentions, secret)


def _build_mention_columns(
    doc_keys: pa.Array, mentions: Iterable[tuple], secret: bytes
) -> Columns:
    """Build ``_MENTIONS_SCHEMA`` columns from ``(row, *mention)`` tuples, where ``row`` indexes ``doc_keys``."""
    columns = rows_to_columns(mentions, "row", *Mention._fields)
    return {
        "doc": doc_keys.take(pa.array(columns["row"], pa.int64())),
        **columns,
        **_hash_instances(columns["instance"], secret),
    }


def _hash_instances(instances: Iterable[str], secret: bytes) -> Columns:
    return {
        "instance": [
            hashlib.blake2b(text.encode(), digest_size=16, key=secret).digest()
            for text in instances
        ]
    }


def _find_plain_word_mentions(
    texts: DataFrame,
    targets: DataFrame,
    get_cues: Callable[[str], list[str]],
    secret: bytes,
) -> DataFrame:
    """Return plain-word mentions that match the instances or patterns in ``targets``, plus some false positives.

    Tasks look up cues in a fixed-size Bloom filter. Saturating it adds false positives but never drops a match.
    """

    def hash_cues(batch: pa.RecordBatch) -> Iterator[Columns]:
        cues = (cue for target in batch[0].to_pylist() for cue in get_cues(target))
        yield {
            "place": [
                zlib.crc32(cue.encode()) % (8 * _BLOOM_FILTER_BYTES) for cue in cues
            ]
        }

    def is_cue(token: str) -> bool:
        bit_index = zlib.crc32(token.encode()) % (8 * _BLOOM_FILTER_BYTES)
        return bloom_filter[bit_index >> 3] >> (bit_index & 7) & 1 == 1

    def extract_word_mentions(batch: pa.RecordBatch) -> Iterator[Columns]:
        for rows, text_batch in iter_text_batches(batch["text"]):
            indexed_texts = enumerate(text_batch.column.to_pylist())
            mentions = (
                (row, *mention)
                for row, text in indexed_texts
                for mention in find_plain_words(text, is_cue)
            )
            yield _build_mention_columns(batch["doc"][rows], mentions, secret)

    bloom_filter = bytearray(_BLOOM_FILTER_BYTES)
    by_byte = map_batches(targets, hash_cues, "place int").groupBy(
        F.expr("place div 8")
    )
    for byte_index, bits in by_byte.agg(
        F.expr("bit_or(shiftleft(1, place % 8))")
    ).collect():
        bloom_filter[byte_index] = bits
    return materialize(
        map_batches(
            texts if any(bloom_filter) else texts.limit(0),
            extract_word_mentions,
            _MENTIONS_SCHEMA,
        )
    )


def _extract_pattern_matches(
    texts: DataFrame,
    patterns: DataFrame,
    trusted: DataFrame,
    bootstrap: BootstrapConfig,
    secret: bytes,
) -> DataFrame:
    """Return the plain words matched by patterns that still meet the confidence threshold.

    Each distinct untrusted word lowers its pattern's confidence, so a generic one like ``at _`` extracts nothing in prose.
    A pattern that fails on a sample also fails on the full corpus, so progressively larger samples prune it cheaply.
    """
    for n_buckets in 64, 8, 1:
        sample = texts.filter(f"pmod(xxhash64(doc), {n_buckets}) = 0")
        matches = _find_plain_word_mentions(
            sample, patterns.select("pattern"), pattern_cues, secret
        )
        matches = salted_join(
            matches.withColumn("pattern", F.explode("patterns")),
            patterns,
            "pattern",
            "doc",
        )
        matches = salted_join(matches, trusted, "instance", "doc", "left").filter(
            "trust IS NULL"
        )
        counts = matches.groupBy("pattern", "total", "size").agg(
            F.count_distinct("instance").alias("n_words")
        )
        rejected = counts.filter(
            f"double(total / (size + n_words + 1)) < {bootstrap.min_confidence}"
        )
        patterns, n_patterns = materialize_and_count(
            patterns.join(rejected, "pattern", "left_anti")
        )
        if not n_patterns:
            return matches.select("doc", *Mention._fields).limit(0)
    return salted_join(
        matches.filter("kind IS NOT NULL"), patterns, "pattern", "doc"
    ).select("doc", *Mention._fields)


def _bootstrap_patterns(
    mentions: DataFrame, seeds: DataFrame, bootstrap: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Propagate trust from the seeds and return the trusted instances and the accepted patterns.

    The instances (``instance, trust``) are the seeds plus everything extracted by an accepted pattern.
    Each ``pattern`` has its instance count as ``size`` and the sum of their trust scores as ``total``.
    """
    edges = mentions.selectExpr(
        "explode(patterns) AS pattern", "instance", "kind IS NULL AS refuted"
    )
    edges = materialize(edges.distinct())
    frequent_patterns = (
        edges.groupBy("pattern").count().filter(F.col("count") > bootstrap.min_support)
    )
    edges = materialize(
        salted_join(edges, frequent_patterns.select("pattern"), "pattern", "instance")
    )
    seeds, n_trusted = materialize_and_count(
        seeds.dropna().distinct().withColumn("trust", F.lit(1.0))
    )

    trusted = seeds
    patterns = edges.selectExpr("pattern", "0 AS total", "0 AS size").limit(0)
    for _ in range(bootstrap.rounds):
        # Sum as decimals so the result is order-independent. The +1 in the denominator penalizes rare patterns.
        agg_exprs = (
            "sum(CAST(trust AS decimal(7, 6))) AS total",
            "count(*) AS size",
            "count(trust) AS support",
        )
        release(patterns)
        patterns = materialize(
            salted_join(edges, trusted, "instance", "pattern", "left")
            .groupBy("pattern")
            .agg(*map(F.expr, agg_exprs))
            .withColumn("trust", F.expr("double(total / (size + 1))"))
            .filter(
                f"support >= {bootstrap.min_support} AND trust >= {bootstrap.min_confidence}"
            )
        )
        extracted = salted_join(
            edges.filter("NOT refuted"), patterns, "pattern", "instance"
        ).select("instance", "trust")
        prev_trusted, n_prev_trusted = trusted, n_trusted
        max_trust = (
            seeds.union(extracted)
            .groupBy("instance")
            .agg(F.max("trust").alias("trust"))
        )
        trusted, n_trusted = materialize_and_count(max_trust)
        if prev_trusted is not seeds:
            release(prev_trusted)
        if n_trusted == n_prev_trusted:
            break
    release(edges)
    return trusted, patterns.select("pattern", "total", "size")
