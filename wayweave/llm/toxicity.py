"""A bag-of-subwords toxicity classifier (based on Joulin et al. 2016 and Bojanowski et al. 2017).

Each word is represented as a bag of character n-grams, each with a learned embedding. A text is the
average of its word vectors, and a linear softmax layer converts that to a probability. A misspelling
unseen in training shares many n-grams with the original word, so it gets a similar representation.

Both the training sample and the model are bounded in size. Scoring takes a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayweave.llm.arrays import RollingHash, group_sums, lengths_to_offsets, ranges
from wayweave.llm.batches import Columns, with_text_columns
from wayweave.llm.documents import text_or_empty
from wayweave.llm.texts import WHITE_SPACE, TextBatch, WordBatch
from wayweave.scratch import materialize, scratch_scope

# Symbols that often replace letters in obfuscated words, such as * ! @ $, are not separators.
_SEPARATORS = WHITE_SPACE + b'.,;:?"()[]{}<>'
_NGRAM_LENGTHS = (3, 4, 5, 6)
_N_HASH_SLOTS = 1 << 21
# Added to the word count when averaging, so that one unusual word cannot dominate a very short text.
_PADDING_WORDS = 20
# Converts the (clean, toxic) class scores to log-odds.
_TOXIC_MINUS_CLEAN = np.array([-1, 1], dtype=np.float32)


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Sampling limits and hyperparameters for training.

    The sample is capped at ``max_rows`` labelled texts and ``max_bytes`` of text, with each class limited
    to half of both. Texts are never truncated; shorter ones are more likely to be sampled because they
    give more labels per byte. The toxic class gets ``toxic_share`` of the loss weight regardless of its
    frequency. An n-gram gets an embedding if it occurs at least ``min_count`` times in the sample, and
    ``sparsity`` is the L1 penalty that shrinks uninformative embeddings to zero.
    """

    max_rows: int = 20_000
    max_bytes: int = 12 << 20
    toxic_share: float = 0.3
    min_count: int = 3
    dimensions: int = 8
    steps: int = 80
    learning_rate: float = 0.8
    sparsity: float = 1e-5
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model: the hash ``slots`` in use, their ``embeddings``, and the softmax ``weights`` and ``bias``."""

    slots: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: TextBatch) -> np.ndarray:
        # Averaging and the linear layer commute, so project each embedding to a scalar first.
        log_odds = np.zeros(_N_HASH_SLOTS)
        log_odds[self.slots] = self.embeddings @ (self.weights @ _TOXIC_MINUS_CLEAN)
        return _binary_softmax(
            _BagOfNgrams(texts).average(log_odds) + self.bias @ _TOXIC_MINUS_CLEAN
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Null labels and null ids are ignored. Identical texts are deduplicated and count as toxic if any copy
    is labelled toxic. With no toxic examples the model scores every text 0; with only toxic examples, 1.
    """
    sample = _sample_training_data(docs, labels, config)
    is_toxic = sample["toxic"].to_numpy().astype(bool)
    if is_toxic.any() and not is_toxic.all():
        return _fit_model(
            _BagOfNgrams(TextBatch(sample["text"].combine_chunks())), is_toxic, config
        )
    single_class_bias = np.array([0, np.inf if is_toxic.any() else -np.inf])
    return ToxicityModel(
        np.zeros(0, dtype=int), np.zeros((0, 1)), np.zeros((1, 2)), single_class_bias
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text is toxic. Null and empty texts are scored on the bias alone."""

    def score_batch(texts: TextBatch) -> Iterator[Columns]:
        yield {"score": model.probabilities(texts)}

    return with_text_columns(docs, score_batch, "score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows that score below ``threshold``, with their original columns."""
    scored = score_toxicity(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.where(F.col("score") < threshold).select("row.*")


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, config: ToxicityTrainingConfig
) -> pa.Table:
    def limit_per_class(df: DataFrame, sort_key: Column) -> DataFrame:
        toxic, clean = (
            df.where(condition).orderBy(sort_key).limit(config.max_rows // 2)
            for condition in ("toxic", "!toxic")
        )
        return toxic.union(clean)

    valid_labels = (
        labels.where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("max(toxic) = 1 AS toxic"))
    )
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = limit_per_class(
        valid_labels, F.xxhash64("doc_id", F.lit(config.seed))
    )
    with scratch_scope():
        texts = docs.select("doc_id", text_or_empty().alias("text")).join(
            F.broadcast(sampled_labels), "doc_id"
        )
        texts = materialize(
            texts.selectExpr(
                "text",
                "toxic",
                "xxhash64(text) AS lot",
                "octet_length(text) AS n_bytes",
            )
        )
        sizes = texts.groupBy("lot").agg(
            F.max("toxic").alias("toxic"), F.max("n_bytes").alias("n_bytes")
        )
        sizes = sizes.where(F.col("n_bytes") <= config.max_bytes // 2)
        sizes = limit_per_class(
            sizes.selectExpr("*", "abs(double(lot)) * n_bytes AS turn"), F.col("turn")
        )
        candidates = sizes.toArrow().to_pandas().sort_values(["turn", "lot"])
        selected_hashes = candidates["lot"][
            candidates.groupby("toxic")["n_bytes"].cumsum() <= config.max_bytes // 2
        ]
        selected_df = docs.sparkSession.createDataFrame(
            pa.table({"lot": pa.array(selected_hashes, pa.int64())})
        )
        sample = (
            texts.join(F.broadcast(selected_df), "lot")
            .groupBy("text")
            .agg(F.max("toxic").alias("toxic"))
        )
        return sample.toArrow().sort_by("text")


class _BagOfNgrams:
    """A sparse linear map from hash slots to texts: slot values are summed per word, then averaged per text."""

    def __init__(self, texts: TextBatch):
        words = WordBatch(texts, _SEPARATORS)
        encoded = words.spellings().dictionary_encode()
        self._word = encoded.indices.to_numpy().astype(np.intp)
        self._n_words = words.counts
        self.sizes = words.counts + _PADDING_WORDS

        normalized_words = pc.utf8_rtrim(pc.utf8_lower(encoded.dictionary), "!").cast(
            pa.string()
        )
        delimited_words = TextBatch(
            pc.binary_join_element_wise("<", normalized_words, ">", "")
        )
        lengths = delimited_words.char_counts()
        hashes = RollingHash(delimited_words.code_points())
        starts = lengths_to_offsets(lengths)[:-1]
        # One entry for whole words and one per n-gram length: the count per distinct word, and the hashes.
        ngrams = [(np.ones_like(lengths), hashes.of(starts, lengths))]
        for n in _NGRAM_LENGTHS:
            counts = np.maximum(lengths - n + 1, 0)
            ngrams.append((counts, hashes.of(ranges(starts, counts), n)))
        self._grams = [
            (counts, (keys & (_N_HASH_SLOTS - 1)).view(np.int64))
            for counts, keys in ngrams
        ]

    def average(self, slot_values: np.ndarray) -> np.ndarray:
        word_values = sum(
            group_sums(slot_values[slots], lengths_to_offsets(counts))
            for counts, slots in self._grams
        )
        return (
            group_sums(word_values[self._word], lengths_to_offsets(self._n_words))
            / self.sizes
        )

    def spread(self, text_values: np.ndarray, n_slots: int) -> np.ndarray:
        """Apply the transpose of :meth:`average`, which backpropagates gradients from texts to slots."""
        word_values = np.bincount(
            self._word, np.repeat(text_values / self.sizes, self._n_words)
        )
        return sum(
            np.bincount(slots, np.repeat(word_values, counts), n_slots)
            for counts, slots in self._grams
        )

    def keep_only(self, slots: np.ndarray) -> None:
        """Keep only the given slots and reindex them from 0."""
        slot_to_idx = np.full(_N_HASH_SLOTS, -1)
        slot_to_idx[slots] = np.arange(len(slots))
        for i, (counts, old_slots) in enumerate(self._grams):
            new_slots = slot_to_idx[old_slots]
            self._grams[i] = (
                group_sums((new_slots >= 0).astype(int), lengths_to_offsets(counts)),
                new_slots[new_slots >= 0],
            )


def _fit_model(
    features: _BagOfNgrams, is_toxic: np.ndarray, config: ToxicityTrainingConfig
) -> ToxicityModel:
    """Train the embeddings and softmax jointly on cross-entropy loss, using Adam with linear learning rate decay."""
    slots = np.flatnonzero(
        features.spread(features.sizes, _N_HASH_SLOTS) >= config.min_count
    )
    features.keep_only(slots)
    sample_weights = np.where(
        is_toxic,
        config.toxic_share / is_toxic.sum(),
        (1 - config.toxic_share) / (~is_toxic).sum(),
    )
    embeddings = _AdamParameter(np.zeros((len(slots), config.dimensions)))
    weights = _AdamParameter(
        np.random.default_rng(config.seed).normal(size=(config.dimensions, 2))
    )
    bias = _AdamParameter(np.zeros(2))

    for step in range(config.steps):
        learning_rate = config.learning_rate * (1 - step / config.steps)
        projection = weights.value @ _TOXIC_MINUS_CLEAN
        log_odds = (
            features.average(embeddings.value @ projection)
            + bias.value @ _TOXIC_MINUS_CLEAN
        )
        error = sample_weights * (_binary_softmax(log_odds) - is_toxic)
        slot_error = features.spread(error, len(slots)).astype(np.float32)
        weights.descend(
            np.outer(slot_error @ embeddings.value, _TOXIC_MINUS_CLEAN), learning_rate
        )
        bias.descend(error.sum() * _TOXIC_MINUS_CLEAN, learning_rate)
        embeddings.descend(
            np.outer(slot_error, projection),
            learning_rate,
            config.sparsity * np.abs(projection),
        )

    is_nonzero = embeddings.value.any(axis=1)
    return ToxicityModel(
        slots[is_nonzero], embeddings.value[is_nonzero], weights.value, bias.value
    )


class _AdamParameter:
    """A trainable array with Adam's first and second moment estimates of its gradient."""

    _DECAYS, _EPSILON = (0.8, 0.95), 1e-4

    def __init__(self, value: np.ndarray):
        self.value = value.astype(np.float32)
        self._mean, self._square, self._steps = (
            np.zeros_like(self.value),
            np.zeros_like(self.value),
            0,
        )

    def descend(
        self, gradient: np.ndarray, rate: float, l1_penalty: np.ndarray | float = 0.0
    ) -> None:
        self._steps += 1
        self._mean += (1 - self._DECAYS[0]) * (gradient - self._mean)
        self._square += (1 - self._DECAYS[1]) * (gradient * gradient - self._square)
        bias_corrections = [1 - decay**self._steps for decay in self._DECAYS]
        step_size = rate / (np.sqrt(self._square / bias_corrections[1]) + self._EPSILON)
        self.value -= step_size * self._mean / bias_corrections[0]
        step_size *= l1_penalty
        self.value -= np.clip(self.value, -step_size, step_size)


def _binary_softmax(log_odds: np.ndarray) -> np.ndarray:
    """Return the positive-class probability (the sigmoid), computed with tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
