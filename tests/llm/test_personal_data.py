"""Tests for PII detection and redaction. All addresses, numbers and account names are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal
from tests.llm.corpus import findings, make_edge_case_documents, table
from wayweave.llm.mentions import SEED_KINDS, find_mentions
from wayweave.llm.personal_data import BootstrapConfig, mark_personal_data, redact_spans
from wayweave.session import run_concurrently

TEXT_FRAGMENTS = [
    *"..@+- ()\naé😀",
    "1",
    "25",
    "256",
    "007",
    "1.2.3.4",
    "4111",
    "4111111111111111",
    "+1 555",
    "b@c.de",
    "٣",
]
HANDLES = [f"handle_{i}x" for i in range(6)]
MIXED_PII_TEXT = (
    "😀 ZK-90210-Q again, and 10.0.0.1, 4111 1111 1111 1111 or +1 (555) 010-9999."
)
TEXTS = [
    *(f"Please reach me at user{i}@example.com soon." for i in range(30)),
    *(f"Or reach me at {handle} instead." for handle in HANDLES),
    *(f"Signed by {handle} today." for handle in HANDLES),
    "Signed by ZK-90210-Q.",
    MIXED_PII_TEXT,
    "Never reach me at 4111111111111112 or 300.1.1.1 please.",
    *(f"Printed in 1999-01-{i:02} only." for i in range(9)),
    *(f"Printed in 10.0.0.{i} only." for i in range(3)),
    *["Forwarded to one@example.com"] * 30,
    "Forwarded to room-12b",
]
ROWS = [*enumerate(TEXTS), *make_edge_case_documents(), *[(None, "a@example.org")] * 2]


def reference_pii_spans(text):
    def get_digits(value):
        return [int(char) for char in value if char in "0123456789"]

    def is_valid_card(value):
        undoubled = get_digits(value)[::-2]
        doubled = get_digits(value)[-2::-2]
        return (
            13 <= len(get_digits(value)) <= 19
            and (sum(undoubled) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0
        )

    formats = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(get_digits(value)) <= 15,
        ),
    }
    text = text if re.search("[0-9@]", text) else ""
    return [
        (kind, *m.span())
        for kind, (regex, is_valid) in formats.items()
        for m in re.finditer(regex, text)
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def results(cluster):
    spark = cluster()

    def run(rows, *options):
        marked = mark_personal_data(table(spark, rows), *options)
        return findings(
            marked.withColumn("clean", redact_spans(F.col("text"), F.col("spans"))),
            "spans",
            "clean",
        )

    date_seeds = spark.createDataFrame(
        [(f"1999-01-0{i}",) for i in range(6)] + [(None,)], "instance string"
    )
    return run_concurrently(
        spark,
        lambda: run(ROWS),
        lambda: run(ROWS, BootstrapConfig(rounds=1), date_seeds),
        lambda: run([]),
    )


def extract_identifiers(rows):
    return {
        text[s["start"] : s["end"]]
        for _, text, spans, _ in rows
        for s in spans
        if s["kind"] == "identifier"
    }


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_seeds_are_leftmost_matches_that_pass_validation(text):
    assert sorted(
        mention[:3] for mention in find_mentions(text) if mention.kind in SEED_KINDS
    ) == sorted(reference_pii_spans(text))


@pytest.mark.parametrize("run", ["a", "1", "1.", "0", "+1", "a@", "1 ", "-"])
def test_detects_email_after_long_repeated_prefix(run):
    text = run * 100_000 + ".0.0.1 x a@example.org"
    assert ("email", len(text) - 13, len(text)) in {
        mention[:3] for mention in find_mentions(text)
    }


def test_bootstrapping_propagates_through_exactly_two_patterns(results):
    assert extract_identifiers(results[0]) == {*HANDLES, "ZK-90210-Q"}


def test_single_round_propagates_one_hop_and_uses_custom_seeds(results):
    assert extract_identifiers(results[1]) == {
        *HANDLES,
        *(f"1999-01-0{i}" for i in range(9)),
    }


def test_preserves_seed_entities_in_order_for_each_row(results):
    seeds = [
        (
            *row[:2],
            [tuple(span.values()) for span in row[2] if span["kind"] in SEED_KINDS],
        )
        for row in results[0]
    ]
    assert_rows_equal(
        seeds,
        [(doc_id, text, reference_pii_spans(text or "")) for doc_id, text in ROWS],
    )
    assert results[2] == []


def test_redaction_replaces_only_detected_spans(results):
    redacted_by_text = {text: redacted for _, text, _, redacted in results[0]}
    assert (
        redacted_by_text[MIXED_PII_TEXT]
        == "😀 <identifier> again, and <ip>, <card> or <phone>."
    )
    assert all(text == redacted for _, text, spans, redacted in results[0] if not spans)


def test_detects_words_and_digit_groups_from_trusted_patterns_or_custom_seeds(cluster):
    # These names, handles and numbers are synthetic.
    expected = {
        **{
            f"Do reach me at {name}.": [name]
            for name in ("jane_doe", "555 010 9999", "janedoe", "jd7")
        },
        "Ask jane_doe\nor dial 555 010 9999 now": ["jane_doe", "555 010 9999"],
        "Never reach me at 4111 1111 1111 1112": [],
        **{f"Look at {'o' * n}h": [] for n in range(40)},
        **{
            f"My alias is {name}": [name]
            for name in ("ann", "Bob", "cyd", "12 34", "dee")
        },
        "Tell Bob, not dee": ["Bob"],
    }
    spark = cluster()
    seeds = spark.createDataFrame(
        [("ann",), ("Bob",), ("cyd",), ("12 34",)], "instance string"
    )
    rows = findings(
        mark_personal_data(
            table(spark, [*enumerate([*TEXTS[:30], *expected])]), seeds=seeds
        ),
        "spans",
    )
    actual = {
        text: [text[span["start"] : span["end"]] for span in spans]
        for doc_id, text, spans in rows
        if doc_id >= 30
    }
    assert actual == expected
