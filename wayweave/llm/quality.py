"""A compression-based text quality classifier (based on Frank, Chui and Witten 2000).

One Zstandard dictionary is trained on good texts and one on bad ones. The better a text compresses with the first
relative to the second, the more likely it is to be good. A logistic regression fitted on held-out texts calibrates
that difference into a probability (Platt 1999).

Each text is compressed in full, as independent chunks. In a single long frame, the compressor would soon match
against the text itself instead of the dictionary, so only the beginning would affect the score.

The model is fitted on a bounded sample and has a bounded size. Scoring is one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayweave.llm.arrays import (
    group_sums,
    lengths_to_offsets,
    lengths_to_group_ids,
    ranges,
)
from wayweave.llm.batches import Columns, with_text_columns
from wayweave.llm.documents import text_or_empty
from wayweave.llm.texts import TextBatch
from wayweave.scratch import materialize_and_aggregate, release

_CHUNK_BYTES = 4096
# Dictionary training parameters: the segment size (k) and the match length used to select segments (d).
_SEGMENT_BYTES, _MATCH_BYTES = 256, 6
_NEWTON_STEPS = 50
# Keeps the coefficients finite when the classes in the sample are perfectly separable.
_L2_PENALTY = 0.05


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Settings for training a quality model.

    The sample is limited to ``max_rows`` labelled texts and ``max_bytes`` in total, with each class capped at
    half of each limit. It is split into ``folds``. Each fold calibrates a pair of dictionaries trained on
    the other folds, so scoring compresses the corpus twice per fold at ``level``.
    """

    max_rows: int = 8000
    max_bytes: int = 16 << 20
    folds: int = 2
    dictionary_bytes: int = 110 << 10
    level: int = 3

    def __post_init__(self):
        if self.folds < 2:
            raise ValueError(
                "calibration needs a fold that the dictionaries have not seen"
            )


@dataclass(frozen=True)
class DictionaryPair:
    good: bytes
    bad: bytes
    level: int

    def evidence(self, texts: TextBatch) -> np.ndarray:
        """Return three features per text.

        The first two are the bytes saved by the good dictionary, normalized by raw size and by compressed size.
        The third decreases with text length, which lets the regression correct for frame header overhead.
        """
        chunks, chunk_offsets = _split_into_chunks(texts)

        def compute_compressed_sizes(dict_data: bytes) -> np.ndarray:
            dictionary = zstandard.ZstdCompressionDict(dict_data)
            compress = zstandard.ZstdCompressor(
                self.level, dictionary, write_dict_id=False
            ).compress
            return group_sums(
                np.array([len(compress(chunk)) for chunk in chunks], dtype=float),
                chunk_offsets,
            )

        good = compute_compressed_sizes(self.good)
        bad = compute_compressed_sizes(self.bad)
        n_bytes = np.diff(texts.offsets) + 1
        return np.column_stack(
            [
                (bad - good) / n_bytes,
                (bad - good) / (bad + good + 1),
                (n_bytes + 32) ** -0.5,
            ]
        )


@dataclass(frozen=True)
class QualityModel:
    """A logistic model whose log-odds of good quality are ``bias`` plus each pair's features times its ``weights``."""

    pairs: Sequence[DictionaryPair]
    weights: Sequence[np.ndarray]
    bias: float
    good_share: float

    def probabilities(self, texts: TextBatch) -> np.ndarray:
        log_odds = self.bias + sum(
            pair.evidence(texts) @ weights
            for pair, weights in zip(self.pairs, self.weights)
        )
        return np.where(
            (np.diff(texts.offsets) > 0) & bool(self.pairs),
            _sigmoid(log_odds),
            self.good_share,
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Fit a model on the documents that ``labels`` (``doc_id``, ``quality``) marks as bad (0) or good (1).

    Other labels, null IDs and empty texts are ignored. Duplicate texts count once, as bad if any of their labels is 0.
    If a class has fewer texts than folds, every score is the fraction of good texts, or 0.5 if no texts are labelled.
    """
    sample, good_prior = _sample_training_data(docs, labels, config)
    return _fit_model(
        sample["text"].combine_chunks(), sample["good"].to_numpy(), good_prior, config
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that the text is good. Null and empty texts get the class prior."""

    def score_batch(texts: TextBatch) -> Iterator[Columns]:
        yield {"score": model.probabilities(texts)}

    return with_text_columns(docs, score_batch, "score double")


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their original columns."""
    scored = score_quality(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.filter(F.col("score") >= threshold).select("row.*")


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, config: QualityTrainingConfig
) -> tuple[pa.Table, float]:
    """Return a ``text, good`` sample in pseudorandom order, and the fraction of all labelled texts that are good."""
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumn(
        "lot", F.xxhash64("text")
    )
    sizes = (
        texts.selectExpr("doc_id", "lot", "octet_length(text) AS n_bytes")
        .filter("n_bytes > 0")
        .distinct()
    )
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("min(quality) = 1 AS good"))
    )
    candidates, good_prior = materialize_and_aggregate(
        sizes.join(valid_labels, "doc_id")
        .groupBy("lot")
        .agg(*(F.min(c).alias(c) for c in ("doc_id", "good", "n_bytes"))),
        "coalesce(avg(int(good)), 0.5D)",
    )
    eligible = candidates.filter(F.col("n_bytes") <= config.max_bytes // 2)
    good, bad = (
        eligible.filter(predicate).orderBy("lot").limit(config.max_rows // 2)
        for predicate in ("good", "NOT good")
    )
    selected = good.union(bad).withColumn(
        "filled", F.expr("sum(n_bytes) OVER (PARTITION BY good ORDER BY lot)")
    )
    selected = selected.filter(F.col("filled") <= config.max_bytes // 2)
    sample = (
        texts.join(F.broadcast(selected), ["doc_id", "lot"])
        .select("lot", "text", "good")
        .distinct()
        .toArrow()
    )
    release(candidates)
    return sample.sort_by("lot"), good_prior


def _fit_model(
    texts: pa.Array,
    is_good: np.ndarray,
    good_prior: float,
    config: QualityTrainingConfig,
) -> QualityModel:
    if min(is_good.sum(), (~is_good).sum()) < config.folds:
        return QualityModel((), (), 0.0, good_prior)
    fold_ids = np.where(is_good, np.cumsum(is_good), np.cumsum(~is_good)) % config.folds
    # The minority class is overrepresented in the sample; reweight to restore the true class proportions.
    sample_weights = np.where(
        is_good, good_prior / is_good.mean(), (1 - good_prior) / (~is_good).mean()
    )
    pairs, fold_coefs = [], []
    for is_held_out in (fold_ids == fold for fold in range(config.folds)):
        good, bad = (
            _train_dictionary(TextBatch(texts.filter(in_class & ~is_held_out)), config)
            for in_class in (is_good, ~is_good)
        )
        pairs.append(DictionaryPair(good, bad, config.level))
        features = pairs[-1].evidence(TextBatch(texts.filter(is_held_out)))
        fold_coefs.append(
            _fit_logistic_regression(
                features, is_good[is_held_out], sample_weights[is_held_out]
            )
            / config.folds
        )
    return QualityModel(
        pairs,
        [coefs[:-1] for coefs in fold_coefs],
        sum(coefs[-1] for coefs in fold_coefs),
        good_prior,
    )


def _train_dictionary(texts: TextBatch, config: QualityTrainingConfig) -> bytes:
    samples = [bytes(chunk) for chunk in _split_into_chunks(texts)[0]]
    try:
        return zstandard.train_dictionary(
            config.dictionary_bytes,
            samples,
            k=_SEGMENT_BYTES,
            d=_MATCH_BYTES,
            level=config.level,
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples, so fall back to using them as a raw-content dictionary.
        return b"".join(samples)[: config.dictionary_bytes]


def _split_into_chunks(texts: TextBatch) -> tuple[list[memoryview], np.ndarray]:
    """Split each text into evenly sized chunks, and return the chunks and each text's offset into them."""
    n_bytes = np.diff(texts.offsets)
    n_chunks = -(-n_bytes // _CHUNK_BYTES)
    text_idx = lengths_to_group_ids(n_chunks)
    data = memoryview(texts.data)
    starts = (
        texts.offsets[text_idx]
        + ranges(0, n_chunks) * n_bytes[text_idx] // n_chunks[text_idx]
    )
    return [
        data[start:end] for start, end in pairwise([*starts.tolist(), len(data)])
    ], lengths_to_offsets(n_chunks)


def _fit_logistic_regression(
    features: np.ndarray, is_good: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit an L2-regularized logistic regression with damped Newton steps. Return the weights followed by the bias."""
    scale = np.append(np.maximum(features.std(axis=0), 1e-3), 1)
    inputs = np.column_stack([features, np.ones(len(features))]) / scale
    coefs = np.zeros(len(scale))
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(inputs @ coefs)
        gradient = inputs.T @ (sample_weights * (probs - is_good)) + _L2_PENALTY * coefs
        hessian = inputs.T * (
            sample_weights * probs * (1 - probs)
        ) @ inputs + _L2_PENALTY * np.eye(len(coefs))
        coefs -= np.linalg.solve(hessian, gradient) / 2
    return coefs / scale


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
