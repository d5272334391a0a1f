"""Queries that run each corpus operator on the ``documents`` table and report texts as digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.bpe import Vocabulary, encode_documents, token_digests
from ordermill.llm.corpus import read_defect_labels, read_table, text_or_empty
from ordermill.llm.decontamination import mark_leaks, split_questions_and_answers
from ordermill.llm.exact_dedup import mark_exact_duplicates
from ordermill.llm.language_model import score_documents
from ordermill.llm.line_dedup import dedupe_lines
from ordermill.llm.near_dedup import mark_near_duplicates
from ordermill.llm.personal_data import PII_KINDS, find_personal_data
from ordermill.llm.quality import score_quality
from ordermill.llm.sharding import assign_shards
from ordermill.llm.suffix_dedup import remove_duplicate_substrings

_SHARDS = 40
# Storage overhead per document, in addition to its text.
_RECORD_BYTES = 16


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _sha256(content: Column | str, name: str) -> Column:
    return F.sha2(content, 256).alias(name)


def _array_size(array: Column | str, name: str) -> Column:
    return F.size(array).cast("long").alias(name)


def ring_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards whose row counts differ by at most one."""
    manifest = _read_documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + _RECORD_BYTES).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    # With bounded loads, the key alone does not determine a row's shard after a shard is added.
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assign_shards(manifest, _SHARDS).select(
        *manifest.columns, "shard", "slot", grown_shard, "home_shard"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's seed counts by kind, seed digest and all spans as ``kind:start:end``."""

    def format_spans(spans: Column | str) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    def filter_seeds(kind: str) -> Column:
        return F.filter(seeds, lambda span: span.kind == kind)

    seeds = F.filter("spans", lambda span: span.seed)
    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(_array_size(filter_seeds(kind), f"n_{kind}") for kind in PII_KINDS),
        _sha256(format_spans(seeds), "base_sha256"),
        format_spans("spans").alias("spans"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and duplicate line counts and a digest of the remaining text."""
    return dedupe_lines(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        _array_size("dropped_lines", "n_dropped"),
        _sha256(text_or_empty(), "kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 90% of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return score_documents(_read_documents(spark, data_dir), held_out).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained document ID and the duplicate group size for each document."""
    docs = _read_documents(spark, data_dir).select(
        "doc_id", "text", _sha256(text_or_empty(), "text_sha256")
    )
    return mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component at 85% similarity of three-word shingles."""
    marked = mark_near_duplicates(
        _read_documents(spark, data_dir), shingle_words=3, threshold=0.85
    )
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched ``benchmark`` items and maximum overlaps."""
    items = split_questions_and_answers(read_table(spark, data_dir, "benchmark"))
    metrics = ("score", "question_overlap", "answer_overlap")
    return mark_leaks(_read_documents(spark, data_dir), items).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        _array_size("leaks", "n_items"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        *(F.zeroifnull(F.array_max(f"leaks.{name}")).alias(name) for name in metrics),
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 100+ bytes; return per-document counts and result digests."""
    return remove_duplicate_substrings(
        _read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        _array_size("removed", "n_spans"),
        _sha256("kept", "kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    encoded = encode_documents(
        _read_documents(spark, data_dir), Vocabulary(), decode=True
    )
    return encoded.select("doc_id", *token_digests())


def quality_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's keep flag and defect risks, using source as host and language as path."""
    docs = _read_documents(spark, data_dir)
    labels = read_defect_labels(spark, data_dir)
    scored_docs = score_quality(docs, labels, host=F.col("source"), path=F.col("lang"))
    metrics = [
        f"{defect}_{metric}"
        for defect in ("junk", "toxic")
        for metric in ("risk", "prior")
    ]
    return scored_docs.select("doc_id", "kept", "quality", *metrics)
