"""Helpers for building and checking small test corpora. All of their text is synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "\t \r\n",
    "x",
    "É é\u00a0İ 😀\x00",
    "\x1c\x85\u2028",
]
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "Row",
    "hash",
    "rank",
    "line",
    "value",
    "kind",
    "node",
    "block",
    "count",
    "a.b",
)
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def corpus(
    spark: SparkSession, docs: Iterable[Document], num_partitions: int = 3
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, doc)) for doc in docs], schema)
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(docs_df: DataFrame, *extra_columns: str) -> DataFrame:
    return docs_df.select(
        "*",
        *(F.lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def assert_conflicting_columns_preserved(rows: list[dict]) -> None:
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"mine"}


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def index_by_doc_id(df: DataFrame) -> dict[int | None, dict]:
    rows = records(df)
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def read_documents(data_dir: str) -> list[Document]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def generate_text(rng: random.Random, num_words: int) -> str:
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "su",
        "té",
        "vo",
        "an",
        "or",
        "ul",
        "ße",
        "ni",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()
