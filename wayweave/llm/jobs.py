"""Predefined jobs over a data directory with the tables ``documents``, ``labels``, ``benchmark`` and ``pages``.

Each job applies one operator to a full table and returns results for every row. Large outputs are replaced
with digests so that runs are easy to compare.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayweave.llm.decontamination import mark_contamination
from wayweave.llm.documents import text_or_empty
from wayweave.llm.exact_dedup import mark_exact_duplicates
from wayweave.llm.jaccard import mark_near_duplicates
from wayweave.llm.mentions import SEED_KINDS
from wayweave.llm.packing import TOKENIZE_BATCH_BYTES, tokenize_and_split, pack_pieces
from wayweave.llm.passages import remove_repeated_passages
from wayweave.llm.personal_data import mark_personal_data
from wayweave.llm.quality import fit_quality, score_quality
from wayweave.llm.token_counts import count_tokens
from wayweave.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from wayweave.llm.url_filter import apply_url_rules
from wayweave.llm.vocabulary import Vocabulary
from wayweave.llm.warc import read_records, write_archives
from wayweave.scratch import new_scratch_path

TOXICITY_THRESHOLD = 0.3
SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 0
# Default URL rules as (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and the characters that fit within ``limit`` tokens."""
    vocabulary = Vocabulary.named("word_bpe_49k.json", tokenizer_dir)
    return count_tokens(_read_documents(spark, data_dir), vocabulary, [limit]).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
        F.col("fitting_chars")[0].alias("fitting_chars"),
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, width: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    return mark_near_duplicates(
        _read_documents(spark, data_dir), width, threshold
    ).drop("text")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans in each document, with counts and a digest of the seed entities."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return mark_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in SEED_KINDS
        ),
        F.sha2(format_spans(filter_spans(*SEED_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Score each document for toxicity. A quarter of the documents, marked ``held_out``, are reserved for evaluation."""
    docs = _read_documents(spark, data_dir)
    return score_toxicity(docs, train_toxicity_model(docs, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Score how likely each document is to be high quality. Training excludes the labels of the ``held_out`` third."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _is_held_out(n_folds=3, fold=1)
    model = fit_quality(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_quality(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    chunks = tokenize_into_chunks(_read_documents(spark, data_dir), tokenizer_dir)
    chunk_metadata = chunks.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(chunk_metadata, SEQUENCE_TOKENS)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict and matching rule for each page's URL."""
    rules = spark.createDataFrame(
        pa.table([*map(list, zip(*URL_RULES))], ["host", "path", "verdict"])
    )
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark exact duplicates and report which document is retained for each distinct text."""
    docs = _read_documents(spark, data_dir).withColumn(
        "text_sha256", F.sha2(text_or_empty(), 256)
    )
    return mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: the overlapping word count and the matched items."""
    return mark_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that already appear in earlier documents."""
    deduplicated = remove_repeated_passages(_read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "shares_passage", "n_removed_words", "source_doc_ids", "text"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then look up each URL and read its records back.

    If ``output`` is not set, the archives go to a scratch path that lasts only as long as the application.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    index = write_archives(pages, output or new_scratch_path(spark))
    return read_records(index, index.captures_of(pages)).select(
        "page_id",
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``docs`` using the labels in ``data_dir``, excluding the held-out fold."""
    return fit_toxicity(
        docs,
        read_corpus_table(docs.sparkSession, data_dir, "labels").filter(
            ~_is_held_out()
        ),
    )


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    batch_bytes: int = TOKENIZE_BATCH_BYTES,
) -> DataFrame:
    """Tokenize documents into chunks of token ids that each fit in a training sequence."""
    return tokenize_and_split(
        docs,
        Vocabulary.named("byte_bpe_50k.json", tokenizer_dir),
        SEQUENCE_TOKENS,
        EOS_TOKEN_ID,
        batch_bytes,
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out(n_folds: int = 4, fold: int = 2) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
