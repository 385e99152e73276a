import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, rows_of
from tests.llm.corpus import findings, make_edge_case_documents, generate_text, table
from wayweave.llm.token_counts import (
    count_tokens,
    longest_prefix_length,
    count_prefix_tokens,
)
from wayweave.llm.vocabulary import Vocabulary

WORD_BPE_TOKENIZER = "word_bpe_49k.json"
PLAIN_FRAGMENTS = [
    *"  \n\t.,!'1a",
    "'ll",
    "'re",
    "'S",
    "the",
    "Information",
    "İ",
    "ẞ",
    "Σ",
    "\u212a",
    *"\xa0\u2003中文😀",
]
EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|endof",
    "e\u0301",
    "\u0301",
    "\u1112\u1161\u11ab",
    "कि",
    "=\u0338",
]


@pytest.fixture(scope="module")
def count():
    tokenizer = Vocabulary.named(WORD_BPE_TOKENIZER).tokenizer
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def generate_random_texts(fragments, n_texts):
    rng = random.Random(1)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(n_texts)
    ]


def compute_token_counts(spark, texts, budgets=()):
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    return count_tokens(
        docs, Vocabulary.named(WORD_BPE_TOKENIZER), budgets, keep_table=True
    )


def test_prefix_counts_match_encoding_each_prefix_separately(spark, count):
    long_words = [
        generate_text(1, 60).replace(" ", ""),
        "a" * 150,
        "ab" * 70,
        "!" * 130,
    ]
    for row in rows_of(
        compute_token_counts(
            spark,
            [
                *generate_random_texts(PLAIN_FRAGMENTS, 600),
                *(generate_text(i, 12) for i in range(300)),
                *long_words,
            ],
        )
    ):
        assert row.prefix_tokens == [
            count(row.text[: n + 1]) for n in range(len(row.text))
        ]


def test_texts_are_not_split_inside_special_tokens_or_before_combining_marks(
    spark, count
):
    first, *others = rows_of(
        compute_token_counts(
            spark,
            [
                "e\u0301a<|endoftext|>b",
                *generate_random_texts(PLAIN_FRAGMENTS + EDGE_CASE_FRAGMENTS, 600),
            ],
        )
    )
    assert first.prefix_tokens == [
        None,
        count("é"),
        count("éa"),
        *[None] * 12,
        count("éa") + 1,
        count("éa") + 2,
    ]
    for row in others:
        assert row.n_tokens == count(row.text)
        assert all(
            prefix_count in (None, count(row.text[: n + 1]))
            for n, prefix_count in enumerate(row.prefix_tokens)
        )


def test_finds_longest_prefix_within_budget_with_non_monotonic_counts(spark, count):
    budgets = (0, 1, 7, 1000)
    result = compute_token_counts(
        spark,
        ["information", "", *generate_random_texts(PLAIN_FRAGMENTS, 100)],
        budgets,
    ).withColumns(
        {
            "from_table": F.array(
                *(
                    longest_prefix_length(F.col("prefix_tokens"), budget)
                    for budget in budgets
                )
            ),
            "in_nine": count_prefix_tokens(F.col("prefix_tokens"), 9),
        }
    )
    assert count("informati") > count("information") == 1
    for row in rows_of(result):
        counts = [count(row.text[:n]) for n in range(len(row.text) + 1)]
        max_lengths = [
            max(n for n, n_tokens in enumerate(counts) if n_tokens <= budget)
            for budget in budgets
        ]
        assert (row.fitting_chars, row.from_table, row.in_nine) == (
            max_lengths,
            max_lengths,
            count(row.text[:9]),
        )


@pytest.mark.parametrize(
    "rows", [make_edge_case_documents(), [(1, None)], []], ids=["odd", "null", "empty"]
)
def test_total_counts_match_tokenizer_on_edge_cases(spark, count, rows):
    result = count_tokens(table(spark, rows), Vocabulary.named(WORD_BPE_TOKENIZER))
    assert_rows_equal(
        findings(result, "n_tokens"), [(*row, count(row[1])) for row in rows]
    )


def test_rejects_vocabulary_without_end_of_word_marker(spark):
    with pytest.raises(ValueError, match="ends of words"):
        count_tokens(table(spark, []), Vocabulary.named("byte_bpe_50k.json"))
