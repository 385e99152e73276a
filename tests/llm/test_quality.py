import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard

from tests.helpers import assert_rows_equal, rows_of
from tests.llm.corpus import findings, make_edge_case_documents, generate_text, table
from wayweave.llm import jobs, quality
from wayweave.llm.quality import (
    QualityTrainingConfig,
    drop_low_quality,
    fit_quality,
    score_quality,
)
from wayweave.llm.texts import TextBatch

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_document_text(doc_id, n_words=120):
    """Generate synthetic prose, or noisy uppercase text for every fourth document ID."""
    return (
        generate_text(doc_id, n_words)
        if doc_id % 4
        else generate_text(doc_id, n_words).upper().replace(" ", "!! | ")
    )


def create_labels(spark, doc_ids):
    return spark.createDataFrame(
        [(doc_id, int(doc_id % 4 > 0)) for doc_id in doc_ids], LABELS_SCHEMA
    )


def reference_quality_score(model, text):
    data, log_odds = (text or "").encode(), model.bias
    n_chunks = -(-len(data) // 4096)
    chunks = [
        data[i * len(data) // n_chunks : (i + 1) * len(data) // n_chunks]
        for i in range(n_chunks)
    ]
    for pair, weights in zip(model.pairs, model.weights):
        dictionaries = map(zstandard.ZstdCompressionDict, (pair.good, pair.bad))
        compressors = (
            zstandard.ZstdCompressor(3, dictionary, write_dict_id=False)
            for dictionary in dictionaries
        )
        good_size, bad_size = (
            sum(len(compressor.compress(chunk)) for chunk in chunks)
            for compressor in compressors
        )
        bytes_saved = bad_size - good_size
        log_odds += weights @ [
            bytes_saved / (len(data) + 1),
            bytes_saved / (bad_size + good_size + 1),
            (len(data) + 33) ** -0.5,
        ]
    return float(np.exp(-np.logaddexp(0, -log_odds))) if data else model.good_share


@pytest.fixture(scope="module")
def model(cluster):
    spark = cluster()
    docs = table(
        spark,
        [
            *((doc_id, generate_document_text(doc_id)) for doc_id in range(200)),
            *make_edge_case_documents(),
        ],
    )
    edge_case_labels = spark.createDataFrame(
        [(None, 0), (1, None), (2, 7), (3, 1), (9000, 0), (9002, 1), (5555, 0)],
        LABELS_SCHEMA,
    )
    return fit_quality(docs, create_labels(spark, range(200)).union(edge_case_labels))


def test_scores_match_reference_on_edge_cases(cluster, model):
    rows = [
        *((doc_id, generate_document_text(doc_id)) for doc_id in range(300, 310)),
        *make_edge_case_documents(),
    ]
    actual = findings(score_quality(table(cluster(), rows), model), "score")
    assert_rows_equal(
        actual,
        [(doc_id, text, reference_quality_score(model, text)) for doc_id, text in rows],
    )
    assert model.good_share == 0.75


def test_drops_unseen_low_quality_documents_and_preserves_others(cluster, model):
    rows = [
        (doc_id, generate_document_text(doc_id, 30 + doc_id % 900))
        for doc_id in range(1000, 9000, 47)
    ]
    docs = table(cluster(), rows)
    assert_rows_equal(
        findings(drop_low_quality(docs, model)), [row for row in rows if row[0] % 4]
    )
    assert findings(drop_low_quality(docs.limit(0), model)) == []


def test_long_text_is_scored_without_truncation(model):
    prefix = generate_document_text(1, 2000)
    good_score, bad_score = model.probabilities(
        TextBatch(
            pa.array(
                [
                    f"{prefix} {generate_document_text(doc_id, 30_000)}"
                    for doc_id in (3, 4)
                ]
            )
        )
    )
    assert bad_score < 0.5 < good_score


def test_training_sample_respects_limits_and_is_deduplicated(cluster):
    spark = cluster()
    docs = table(
        spark, [(doc_id, generate_document_text(doc_id % 100)) for doc_id in range(400)]
    )
    for config in (
        QualityTrainingConfig(max_rows=20),
        QualityTrainingConfig(max_bytes=30_000),
    ):
        sample, good_share = quality._sample_training_data(
            docs, create_labels(spark, range(400)), config
        )
        texts = sample["text"].to_pylist()
        assert (
            10 < len(set(texts)) == len(texts) <= config.max_rows and good_share == 0.75
        )
        assert len("".join(texts).encode()) <= config.max_bytes


@pytest.mark.parametrize(
    ("keys", "score"),
    [([], 0.5), ([1, 2, 3], 1.0), ([0, 4], 0.0), ([0, 1, 2, 3], 0.75)],
)
def test_falls_back_to_class_prior_with_too_few_labels(cluster, keys, score):
    docs = table(
        cluster(), [(doc_id, generate_document_text(doc_id)) for doc_id in range(8)]
    )
    fitted = fit_quality(docs, create_labels(docs.sparkSession, keys))
    assert (
        fitted.probabilities(
            TextBatch(
                pa.array([generate_document_text(0), generate_document_text(1), None])
            )
        ).tolist()
        == [score] * 3
    )


def test_small_sample_uses_raw_texts_as_dictionary():
    doc_ids = np.array([0, 4, 1, 2])
    fitted = quality._fit_model(
        pa.array([generate_document_text(doc_id) for doc_id in doc_ids.tolist()]),
        doc_ids % 4 > 0,
        0.5,
        QualityTrainingConfig(),
    )
    bad_score, good_score = fitted.probabilities(
        TextBatch(pa.array([generate_document_text(8), generate_document_text(9)]))
    )
    assert bad_score < 0.5 < good_score


def test_calibration_recovers_known_coefficients():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(40_000, 2)) * [0.01, 3]
    is_good = rng.random(len(features)) < 1 / (1 + np.exp(-(features @ [150, 0] + 1)))
    assert np.allclose(
        quality._fit_logistic_regression(features, is_good, np.ones(len(features))),
        [150, 0, 1],
        0.05,
        0.02,
    )


def test_held_out_labels_are_predicted_with_calibrated_scores(spark):
    data_dir = Path(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = rows_of(jobs.quality_scores(spark, str(data_dir)))
    assert len(rows) == pq.read_metadata(data_dir / "documents.parquet").num_rows
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )

    label_by_id = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(data_dir / "labels.parquet").to_pylist()
    }
    scores, labels = np.array(
        [
            (r.score, label_by_id[r.doc_id])
            for r in rows
            if r.held_out and r.doc_id in label_by_id
        ]
    ).T
    assert (scores[labels == 1] >= 0.5).mean() > 0.98 and (
        scores[labels == 0] < 0.5
    ).mean() > 0.85
    assert (
        abs(scores.mean() - labels.mean()) < 0.02
        and np.mean((scores - labels) ** 2) < 0.02
    )
