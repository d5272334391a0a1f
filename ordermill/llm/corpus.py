"""Shared helpers for corpus operators: reading documents, building keys and joining results.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Operators return its rows
with columns added. An added column replaces any input column of the same name; all other columns
pass through, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.sources.files import literal_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
KEY_FIELD = "key struct<doc_id:bigint,checksum:bigint>"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet dataset from ``data_dir``."""
    return spark.read.parquet(literal_path(f"{data_dir}/{name}.parquet"))


def read_defect_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table and derive the boolean defect columns ``junk`` and ``toxic``."""
    labels = read_table(spark, data_dir, "labels")
    return labels.selectExpr("doc_id", "quality = 0 AS junk", "toxic = 1 AS toxic")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def document_key() -> Column:
    """Build a key from the id and a text checksum to distinguish rows with duplicate or null ids."""
    checksum = F.xxhash64(text_or_empty()).alias("checksum")
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), checksum).alias("key")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_on_document_key(
    docs: DataFrame, results: DataFrame, deduplicate: bool = False
) -> DataFrame:
    """Left join ``docs`` to ``results``, which must have at most one row per document ``key``.

    If ``deduplicate`` is set, return only one row for each combination of id and text.
    """
    join_key = unique_column_name(docs, "key")
    results = results.withColumnRenamed("key", join_key)
    keyed = docs.drop(*results.columns).withColumn(join_key, document_key())
    joined = keyed.join(results, join_key, "left")
    return (joined.dropDuplicates([join_key]) if deduplicate else joined).drop(join_key)
