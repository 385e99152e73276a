"""Tests for the toxicity classifier. The "insults" and their misspellings are synthetic nonsense words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_rows_equal
from tests.llm.corpus import findings, make_edge_case_documents, generate_text, table
from wayweave.llm import toxicity
from wayweave.llm.arrays import RollingHash
from wayweave.llm.texts import TextBatch
from wayweave.llm.toxicity import (
    ToxicityTrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)

INSULTS = ["zorblaxian", "quibbertwit", "snarflewump"]
MISSPELLED_INSULTS = ["zorblaxxian", "Quibbertw1t!", "snarfl3wump"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_comments(doc_ids, insults):
    """Generate (doc_id, text) rows, inserting insults when the ID is a multiple of four."""

    def generate_comment(doc_id):
        rng = random.Random(doc_id)
        words = generate_text(doc_id, 20 + doc_id % 30).split()
        for _ in range(0 if doc_id % 4 else 3):
            words.insert(rng.randrange(len(words)), rng.choice(insults))
        return " ".join(words)

    return [(doc_id, generate_comment(doc_id)) for doc_id in doc_ids]


@pytest.fixture(scope="module")
def labelled(spark):
    edge_case_labels = [
        (None, 1),
        (1, None),
        (4, 1),
        (4, 0),
        (9000, 0),
        (9020, 0),
        (77_777, 1),
    ]
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(600)] + edge_case_labels,
        LABELS_SCHEMA,
    )
    return (
        table(
            spark, generate_comments(range(600), INSULTS) + make_edge_case_documents()
        ),
        labels,
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_toxicity(*labelled)


@pytest.mark.parametrize(
    "insults", [INSULTS, MISSPELLED_INSULTS], ids=["as seen", "misspelled"]
)
def test_classifies_held_out_texts(spark, model, insults):
    scored = findings(
        score_toxicity(
            table(spark, generate_comments(range(1000, 1400), insults)), model
        ),
        "score",
    )
    assert sum(
        (score >= 0.3) == (doc_id % 4 == 0) for doc_id, _, score in scored
    ) >= 0.98 * len(scored)


def test_long_text_is_scored_without_truncation(spark, model):
    rows = [
        (1, generate_text(1, 50_000)),
        (2, generate_text(1, 50_000) + " zorblaxian" * 5000),
    ]
    assert [
        doc_id for doc_id, _ in findings(drop_toxic(table(spark, rows), model, 0.3))
    ] == [1]


@pytest.mark.parametrize(
    "rows", [make_edge_case_documents(), [(1, None)], []], ids=["odd", "null", "empty"]
)
def test_edge_case_rows_have_low_toxicity_scores(spark, model, rows):
    scored = findings(score_toxicity(table(spark, rows), model), "score")
    assert_rows_equal([row[:2] for row in scored], rows)
    assert all(0 <= score < 0.3 for *_, score in scored)


def test_training_sample_respects_limits_and_is_independent_of_partitioning(labelled):
    docs, labels = labelled
    config = ToxicityTrainingConfig(max_rows=40, max_bytes=6000)
    sample = toxicity._sample_training_data(docs, labels, config)
    assert (
        10 < len(sample) <= 40
        and len("".join(sample["text"].to_pylist()).encode()) <= 6000
    )
    assert sample == toxicity._sample_training_data(
        docs.repartition(5), labels.repartition(2), config
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0)]
)
def test_single_class_labels_produce_constant_score(spark, labels, score):
    docs = table(spark, [(1, "some words"), (2, None)])
    constant_model = fit_toxicity(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert [
        row[2] for row in findings(score_toxicity(docs, constant_model), "score")
    ] == [score] * 2


def test_training_on_blank_texts_fits_only_bias(spark):
    docs = table(spark, [(1, None), (2, " ")])
    bias_only_model = fit_toxicity(
        docs, spark.createDataFrame([(1, 0), (2, 1)], LABELS_SCHEMA)
    )
    assert [
        row[2] for row in findings(score_toxicity(docs, bias_only_model), "score")
    ] == pytest.approx([0.3] * 2, abs=0.02)


def test_score_matches_softmax_of_averaged_subword_embeddings(model):
    embedding_by_slot = dict(zip(model.slots.tolist(), model.embeddings))

    def hash_to_slot(ngram):
        hashes = RollingHash(np.array([*map(ord, ngram)])).of(np.array([0]), len(ngram))
        return int(hashes[0]) % toxicity._N_HASH_SLOTS

    def reference_score(text):
        words = [f"<{word.lower().rstrip('!')}>" for word in text.split()]
        ngrams = [
            word[i : i + n]
            for word in words
            for n in (3, 4, 5, 6)
            for i in range(len(word) - n + 1)
        ]
        total = sum(
            (embedding_by_slot.get(hash_to_slot(ngram), 0) for ngram in words + ngrams),
            np.zeros(len(model.weights)),
        )
        clean_logit, toxic_logit = (
            total / (len(words) + 20) @ model.weights + model.bias
        )
        return np.exp(toxic_logit - np.logaddexp(clean_logit, toxic_logit))

    texts = [
        "",
        *(text for _, text in generate_comments(range(2000, 2012), MISSPELLED_INSULTS)),
    ]
    assert np.allclose(
        model.probabilities(TextBatch(pa.array(texts))),
        [*map(reference_score, texts)],
        rtol=1e-3,
    )


def test_backpropagated_gradients_match_finite_differences():
    bags = toxicity._BagOfNgrams(
        TextBatch(pa.array([text for _, text in generate_comments(range(8), INSULTS)]))
    )
    rng = np.random.default_rng(0)
    is_toxic = np.arange(8) % 4 == 0
    log_odds, direction = rng.normal(size=(2, toxicity._N_HASH_SLOTS))

    def loss(slot_log_odds):
        return np.logaddexp(
            0, np.where(is_toxic, -1, 1) * bags.average(slot_log_odds)
        ).sum()

    gradient = bags.spread(
        toxicity._binary_softmax(bags.average(log_odds)) - is_toxic,
        toxicity._N_HASH_SLOTS,
    )
    numerical_derivative = (
        loss(log_odds + 1e-5 * direction) - loss(log_odds - 1e-5 * direction)
    ) / 2e-5
    assert gradient @ direction == pytest.approx(numerical_derivative, rel=1e-6)
