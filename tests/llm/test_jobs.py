"""End-to-end tests of the built-in jobs and the corpus pipeline on full tables."""

import hashlib
import os
import zlib
from collections import Counter
from functools import partial
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.helpers import assert_rows_equal, rows_of
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    replace_random_words,
    findings,
    make_edge_case_documents,
    generate_text,
    table,
)
from tests.llm.test_personal_data import reference_pii_spans
from tests.llm.test_toxicity import INSULTS, generate_comments
from wayweave.llm import jobs, statements
from wayweave.llm.vocabulary import Vocabulary
from wayweave.session import run_concurrently

DATA_DIR = Path(os.environ["TEST_DATA_DIR"], "sf0.01")
REFERENCE_QUERIES = {
    jobs.near_duplicate_groups: statements.NEAR_DUPLICATE_GROUPS_SQL,
    jobs.url_verdicts: statements.URL_VERDICTS_SQL,
    jobs.exact_copies: statements.EXACT_DUPLICATES_SQL,
    jobs.benchmark_overlap: statements.BENCHMARK_OVERLAP_SQL,
    jobs.archived_pages: statements.ARCHIVED_PAGES_SQL,
}
ESSAY = generate_text("essay", 300)
QUESTION = generate_text("question", 15)
INJECTED_DOCS = [
    (1000, ESSAY),
    (1001, ESSAY),
    (1002, replace_random_words(ESSAY, 1, 3)),
    (1003, f"{generate_text('leak', 40)} {QUESTION}"),
]


def write_corpus(folder, documents, labels, benchmark):
    schemas = {
        "documents": {"doc_id": pa.int64(), "text": pa.string()},
        "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
        "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    }
    for (name, fields), rows in zip(schemas.items(), (documents, labels, benchmark)):
        schema = pa.schema(fields | dict.fromkeys(CONFLICTING_COLUMNS, pa.string()))
        rows = pa.Table.from_pylist([dict(zip(fields, row)) for row in rows], schema)
        pq.write_table(rows, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def reports(spark, tmp_path_factory):
    """Collect the output of each job, and of the pipeline on two synthetic corpora. Runs are concurrent because each mostly waits."""
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)]
    documents = [
        *generate_comments(range(300), INSULTS),
        *INJECTED_DOCS,
        *make_edge_case_documents(),
    ]
    other_jobs = (
        jobs.token_counts,
        jobs.personal_data_spans,
        jobs.packing_layout,
        jobs.deduplicated_passages,
    )
    runs = {job: (job, str(DATA_DIR)) for job in (*REFERENCE_QUERIES, *other_jobs)}
    runs[jobs.toxicity_scores] = jobs.toxicity_scores, str(DATA_DIR.with_name("sf0.1"))
    for name, tables in {
        "planted": (documents, labels, [(1, QUESTION)]),
        "empty": ([], [], []),
    }.items():
        runs[name] = corpus_pipeline.run, write_corpus(
            tmp_path_factory.mktemp(name), *tables
        )
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    actions = (
        lambda job=job, folder=folder: rows_of(job(session, folder))
        for job, folder in runs.values()
    )
    return dict(zip(runs, run_concurrently(session, *actions)))


@pytest.fixture(scope="module")
def texts():
    return dict(
        zip(
            *pq.read_table(DATA_DIR / "documents.parquet", columns=["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )


@pytest.mark.parametrize("job", REFERENCE_QUERIES)
def test_job_matches_reference_query(reports, job):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.read_parquet(str(DATA_DIR / f"{name}.parquet")).create_view(name)
        expected = connection.sql(REFERENCE_QUERIES[job])
        assert list(reports[job][0]._fields) == expected.columns
        assert_rows_equal(reports[job], expected.fetchall())


def test_token_counts_match_tokenizer(reports, texts):
    tokenizer = Vocabulary.named("word_bpe_49k.json").tokenizer
    counts = {
        doc_id: len(tokenizer.encode(text, add_special_tokens=False))
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 2048)
        for doc_id, count in counts.items()
    ]
    assert_rows_equal([row[:4] for row in reports[jobs.token_counts]], expected)
    for row in reports[jobs.token_counts]:
        assert (row.fitting_chars < len(texts[row.doc_id])) == row.over_limit


def test_packing_layout_covers_all_tokens_with_little_padding(reports, texts):
    tokenizer = Vocabulary.named("byte_bpe_50k.json").tokenizer
    chunks = reports[jobs.packing_layout]
    expected = []
    for doc_id, text in texts.items():
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        doc_chunks = {
            start: token_ids[start : start + 1024]
            for start in range(0, len(token_ids), 1024)
        }
        expected += [
            (doc_id, start, len(chunk), zlib.crc32(chunk), len(token_ids))
            for start, chunk in doc_chunks.items()
        ]
    assert_rows_equal([chunk[:5] for chunk in chunks], expected)
    assert sum(chunk.length for chunk in chunks) >= 0.98 * 1024 * len(
        {chunk.sequence_id for chunk in chunks}
    )


def test_pii_spans_list_seed_entities_first(reports, texts):
    assert len(reports[jobs.personal_data_spans]) == len(texts)
    for row in reports[jobs.personal_data_spans]:
        seeds = reference_pii_spans(texts[row.doc_id])
        serialized_seeds = ",".join(":".join(map(str, seed)) for seed in seeds)
        assert list(row[1:5]) == [
            sum(seed[0] == kind for seed in seeds)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert (
            row.spans.startswith(serialized_seeds)
            and row.base_sha256 == hashlib.sha256(serialized_seeds.encode()).hexdigest()
        )


def test_detects_toxicity_in_held_out_documents(reports):
    labels = pq.read_table(DATA_DIR.with_name("sf0.1") / "labels.parquet").to_pydict()
    label_by_doc_id = dict(zip(labels["doc_id"], labels["toxic"]))
    rows = reports[jobs.toxicity_scores]
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    false_positive_rate, recall = (
        np.mean(
            [
                row.predicted
                for row in rows
                if row.held_out and label_by_doc_id.get(row.doc_id) == label
            ]
        )
        for label in (0, 1)
    )
    assert recall >= 0.9 and false_positive_rate <= 0.03


def test_passage_dedup_empties_later_duplicates_of_long_documents(reports, texts):
    first_id_by_text = {
        text: doc_id for doc_id, text in sorted(texts.items(), reverse=True)
    }
    duplicates = [
        row
        for row in reports[jobs.deduplicated_passages]
        if first_id_by_text[texts[row.doc_id]] != row.doc_id
    ]
    assert duplicates and all(
        (row.text.strip() == "") == (len(texts[row.doc_id].split()) >= 50)
        for row in duplicates
    )


def test_pipeline_packs_only_clean_deduplicated_documents(reports):
    clean_ids = [doc_id for doc_id in range(300) if doc_id % 4]
    edge_case_ids = [9002, 9003, 9004, 9006, 9007, 9008, 9009, 9020, 9021, 9021, None]
    packed_ids = [(chunk.doc_id,) for chunk in reports["planted"] if chunk.start == 0]
    assert_rows_equal(
        packed_ids, [(doc_id,) for doc_id in (*clean_ids, 1001, *edge_case_ids)]
    )
    assert reports["empty"] == []


def test_each_stage_preserves_edge_case_rows_and_extra_columns(cluster, tmp_path):
    spark = cluster()
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)]
    folder = write_corpus(
        tmp_path, generate_comments(range(200), INSULTS), labels, [(1, QUESTION)]
    )
    rows = [
        *generate_comments([400, 401], INSULTS),
        *INJECTED_DOCS,
        *make_edge_case_documents(),
    ]
    stages = (
        partial(stage, spark, table(spark, rows), folder)
        for _, stage in corpus_pipeline.STAGES
    )
    *filtered_dfs, packed_df = run_concurrently(spark, *stages)

    dropped_ids_by_stage = [
        [400],
        [1000, 9000, 9001, 9020, None, None],
        [1001, 1002, 9005, 9020, None],
        [1003],
    ]
    for retained, dropped_ids in zip(filtered_dfs, dropped_ids_by_stage):
        retained = Counter(findings(retained))
        assert retained <= Counter(rows) and Counter(
            doc_id for doc_id, _ in (Counter(rows) - retained).elements()
        ) == Counter(dropped_ids)

    tokenizer = Vocabulary.named("byte_bpe_50k.json").tokenizer
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        expected += [
            (doc_id, start, token_ids[start : start + 1024].tobytes())
            for start in range(0, len(token_ids), 1024)
        ]
    assert_rows_equal(rows_of(packed_df.select("doc_id", "start", "ids")), expected)
