"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All stages except the last only filter rows, preserving
any extra columns. Null text is treated as empty, rows with the same id and text are deduplicated in the
second stage, very long texts are evaluated and packed without truncation, and empty input gives empty output.
``sf_dir`` is the directory containing the ``documents``, ``labels`` and ``benchmark`` tables.

The stages share executors, so each lowers the session's Arrow batch size unless it is already configured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayweave.llm import jobs
from wayweave.llm.batches import limit_arrow_batch_size
from wayweave.llm.decontamination import drop_contaminated
from wayweave.llm.exact_dedup import drop_exact_duplicates
from wayweave.llm.jaccard import drop_near_duplicates
from wayweave.llm.packing import pack_pieces
from wayweave.llm.texts import BATCH_BYTES
from wayweave.llm.toxicity import drop_toxic
from wayweave.scratch import materialize, release


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled data in ``sf_dir``. No-op without toxic labels."""
    limit_arrow_batch_size(spark)
    model = jobs.train_toxicity_model(
        jobs.read_corpus_table(spark, sf_dir, "documents"), sf_dir
    )
    return drop_toxic(docs, model, jobs.TOXICITY_THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id."""
    limit_arrow_batch_size(spark)
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard threshold 0.8 on five-word shingles), keeping the smallest id per cluster."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or the entire item if it is shorter."""
    limit_arrow_batch_size(spark)
    return drop_contaminated(docs, jobs.read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a packed sequence.

    Use :func:`wayweave.llm.packing.assemble_sequences` to concatenate and pad the chunks.
    """
    limit_arrow_batch_size(spark)
    chunks = jobs.tokenize_into_chunks(docs, batch_bytes=BATCH_BYTES)
    return pack_pieces(chunks, jobs.SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs, previous_docs = materialize(stage(spark, docs, sf_dir)), docs
        release(previous_docs)
    return docs
