"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random
import re
import string

from pyspark.sql import functions as F

from tests.helpers import rows_of

# Output and intermediate column names used by operators, which may collide with input columns.
CONFLICTING_COLUMNS = (
    "doc set size row page key name block spans score kept group_size component_id n_tokens n_hit "
    "n_removed_words source_doc_ids host rule start length offset payload content original _salt"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, n_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(number_to_word(rng.randrange(vocabulary)) for _ in range(n_words))


def number_to_word(number):
    return "".join(
        "ba ce di fo gü ha ke li mo ñu".split()[int(digit)] for digit in str(number)
    )


def replace_random_words(text, seed, n_edits):
    """Replace `n_edits` randomly chosen words in the text with new words."""
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = number_to_word(rng.randrange(10**8, 10**9))
    return " ".join(words)


def words_of(text, pattern=r"[^ \t-\r]+"):
    return re.findall(pattern, (text or "").translate(_LOWER))


def make_edge_case_documents(first_id=9000):
    """Return rows covering null, empty, blank and very long texts, a duplicate row, an ID with two texts, and null IDs."""
    texts = [
        None,
        None,
        "",
        " \n\t ",
        "one",
        "ONE",
        "x" * 100_000,
        generate_text("long", 60_000),
        "la " * 3000,
        "\0😀",
    ]
    duplicate_row = (first_id + 20, generate_text("twice", 80))
    shared_id = first_id + 21
    return [
        *enumerate(texts, first_id),
        *(
            duplicate_row,
            duplicate_row,
            (shared_id, generate_text("this", 70)),
            (shared_id, generate_text("that", 70)),
        ),
        *(
            (None, generate_text("nameless", 60)),
            (None, generate_text("this", 70)),
            (None, None),
        ),
    ]


def table(spark, rows, schema="doc_id bigint, text string"):
    """Create a multi-partition DataFrame with extra columns that exercise name collisions."""
    return spark.createDataFrame(rows, schema).withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS}
    )


def findings(result_df, *added_columns, keys=("doc_id", "text")):
    """Collect the key and added columns, asserting that column names are unique and pass-through columns are unchanged."""
    rows = rows_of(
        result_df.select(
            *keys,
            *added_columns,
            F.array(*set(CONFLICTING_COLUMNS).difference(added_columns)).alias(
                "others"
            ),
        )
    )
    assert len(set(result_df.columns)) == len(result_df.columns) and all(
        set(row.others) == {"mine"} for row in rows
    )
    return [row[:-1] for row in rows]
