"""Tests for exact deduplication: chunked fingerprinting and hash collision handling."""

from __future__ import annotations

import random

from ordermill.llm.exact_dedup import fingerprints, mark_exact_duplicates
from tests.llm import support
from tests.llm.support import corpus, records


def assert_exact_duplicates_marked(rows, docs):
    assert len(rows) == len(docs)
    for row in rows:
        ids = [i for i, text in docs if (text or "") == (row["text"] or "")]
        keep_id = max((i for i in ids if i is not None), default=None)
        expected = (keep_id, len(ids), row["doc_id"] == keep_id)
        assert (row["keep_id"], row["group_size"], row["kept"]) == expected


def test_fingerprint_is_independent_of_chunk_size(spark):
    texts = [
        "",
        "\x00",
        "\x00\x00",
        "ab",
        "ba",
        support.generate_text(random.Random(1), 300),
    ]
    contents_df = corpus(spark, enumerate(texts)).selectExpr(
        "doc_id AS key", "binary(text) AS content"
    )
    unchunked, *chunked = (
        sorted(fingerprints(contents_df, size).collect()) for size in (1 << 16, 7, 1)
    )
    assert chunked == [unchunked, unchunked]
    assert len({str(row.fingerprint) for row in unchunked}) == len(texts)


def test_fingerprint_collisions_do_not_merge_distinct_texts(spark):
    rng = random.Random(5)
    docs = [(i, "".join(rng.choices("ab", k=6))) for i in range(200)]
    rows = records(
        mark_exact_duplicates(corpus(spark, docs), chunk_bytes=4, moduli=(3,))
    )
    assert_exact_duplicates_marked(rows, docs)


def test_handles_edge_case_rows(spark):
    long_text = "é" * 1_500_000
    docs = [
        *enumerate(
            [*support.EDGE_CASE_TEXTS, long_text, long_text, f"{long_text[1:]}è", "X"]
        )
    ]
    docs += [(5, "x"), (5, "other"), (None, "x"), (None, "alone")]
    rows = records(
        mark_exact_duplicates(
            support.with_conflicting_columns(corpus(spark, docs), "kept")
        )
    )
    assert_exact_duplicates_marked(rows, docs)
    support.assert_conflicting_columns_preserved(rows)
    assert mark_exact_duplicates(corpus(spark, [])).collect() == []
