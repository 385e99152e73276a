import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, rows_of
from tests.llm.corpus import findings, make_edge_case_documents, generate_text, table
from wayweave.llm import exact_dedup
from wayweave.llm.exact_dedup import (
    drop_exact_duplicates,
    compute_content_ids,
    mark_exact_duplicates,
)


def expected_duplicate_flags(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    keep_ids = {
        text: max((doc_id for doc_id in doc_ids if doc_id is not None), default=None)
        for text, doc_ids in groups.items()
    }
    return [
        (
            doc_id,
            text,
            keep_ids[text or ""],
            len(groups[text or ""]),
            doc_id == keep_ids[text or ""],
        )
        for doc_id, text in rows
    ]


def test_distinguishes_texts_that_differ_in_any_block(cluster):
    rng = random.Random(0)
    rows = [
        (
            i,
            "".join(
                rng.choices(["ab", "ab", "ab", "é", "a", "\0"], k=rng.randrange(12))
            ),
        )
        for i in range(1500)
    ]
    marked_df = mark_exact_duplicates(table(cluster(), rows), block_bytes=3)
    assert_rows_equal(
        findings(marked_df, "keep_id", "group_size", "kept"),
        expected_duplicate_flags(rows),
    )


@pytest.mark.parametrize(
    "rows",
    [[*make_edge_case_documents(), (1, "x" * 100_000), (2, "x" * 99_999)], []],
    ids=["odd", "empty"],
)
def test_deduplicates_edge_case_rows(spark, rows):
    expected = expected_duplicate_flags(rows)
    assert_rows_equal(
        findings(
            mark_exact_duplicates(table(spark, rows), 1 << 17),
            "keep_id",
            "group_size",
            "kept",
        ),
        expected,
    )
    deduplicated = [
        (doc_id, text or "")
        for doc_id, text in findings(drop_exact_duplicates(table(spark, rows), 1 << 20))
    ]
    assert_rows_equal(
        deduplicated,
        {(doc_id, text or "") for doc_id, text, *_, is_kept in expected if is_kept},
    )


def test_content_ids_are_correct_when_all_hashes_collide(cluster, monkeypatch):
    monkeypatch.setattr(
        F, "xxhash64", lambda column: F.length(column).cast("bigint") * 0
    )
    rows = [(i, generate_text(i % 7, 2)) for i in range(200)]
    id_pairs = {
        (row.identity, row.doc["id"] % 7)
        for row in rows_of(compute_content_ids(table(cluster(), rows), block_bytes=16))
    }
    assert len(id_pairs) == len(dict(id_pairs)) == 7


def test_duplicate_blocks_are_distributed_across_tasks(cluster):
    blocks_df = (
        cluster()
        .range(900)
        .selectExpr(
            "(id, 0L AS variant) AS doc",
            "0 AS place",
            "1 AS n_places",
            "1L AS n_rows",
            "binary('same') AS block",
        )
    )
    block_id_counts = Counter(
        row.name
        for row in rows_of(
            exact_dedup._assign_local_block_ids(blocks_df, 0).filter("block IS NULL")
        )
    )
    assert len(block_id_counts) == 3 and max(block_id_counts.values()) < 450
