"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing
``labels`` and ``benchmark``. All stages except the last return exactly the five document columns.
Nulls pass through unless a stage states otherwise, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.bpe import Vocabulary, encode_documents, token_digests
from ordermill.llm.corpus import DOCUMENT_COLUMNS, read_defect_labels, read_table
from ordermill.llm.decontamination import mark_leaks, split_questions_and_answers
from ordermill.llm.line_dedup import dedupe_lines
from ordermill.llm.near_dedup import mark_near_duplicates
from ordermill.llm.quality import score_quality
from ordermill.sources.scratch import materialize


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality or toxic. Null text is scored as an empty string."""
    scored = score_quality(
        docs,
        read_defect_labels(spark, sf_dir),
        host=F.col("source"),
        path=F.col("lang"),
    )
    return scored.filter("kept").select(*DOCUMENT_COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in an earlier document. Documents left empty are retained."""
    n_chars = F.when(F.size("dropped_lines") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return dedupe_lines(docs).withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row (the lowest ID) per near-duplicate cluster, plus all documents with no words."""
    return (
        mark_near_duplicates(docs, once=True).filter("kept").select(*DOCUMENT_COLUMNS)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    items = split_questions_and_answers(read_table(spark, sf_dir, "benchmark"))
    return (
        mark_leaks(docs, items).filter(F.size("leaks") == 0).select(*DOCUMENT_COLUMNS)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, with digests of the IDs and the decoded text."""
    encoded = encode_documents(docs, Vocabulary(), decode=True)
    return encoded.select("doc_id", *token_digests(), "token_ids")


PIPELINE_STAGES = [
    ("quality_classifier", drop_poor_documents),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
