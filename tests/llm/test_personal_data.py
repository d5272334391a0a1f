"""Tests for PII detection: seed spans against reference regexes, and pattern bootstrapping.

All addresses and numbers in this module are synthetic.
"""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from ordermill.llm import queries
from ordermill.llm.personal_data import find_personal_data, redact_spans
from tests.llm import support
from tests.llm.support import index_by_doc_id, corpus, records


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    terms = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    )
    return 16 <= len(extract_digits(value)) <= 19 and sum(terms) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_seed_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def get_spans(row, seed=True):
    return [
        (s["kind"], s["start"], s["end"]) for s in row["spans"] if s["seed"] == seed
    ]


def test_query_reports_seed_spans_without_false_positives(spark, sample_data):
    rows = index_by_doc_id(queries.personal_data(spark, sample_data))
    for doc_id, text in support.read_documents(sample_data):
        seeds, row = find_seed_spans(text), rows[doc_id]
        assert row["spans"] == ",".join(":".join(map(str, seed)) for seed in seeds)
        assert row["base_sha256"] == support.sha256(row["spans"])
        assert all(
            row[f"n_{kind}"] == [seed[0] for seed in seeds].count(kind)
            for kind in PII_RULES
        )


def test_finds_seed_spans_in_fuzzed_and_edge_case_rows(spark):
    rng = random.Random(2)
    fragments = "a@b.c _ @ . - + ( ) 0 25 256 1.2.3.4 4111111111111111 +49 30 901820 é 😀".split()
    fuzzed_texts = [
        "".join(rng.choices([*fragments, " ", " ", "\n"], k=40)) for _ in range(400)
    ]
    texts = [
        *fuzzed_texts,
        *support.EDGE_CASE_TEXTS,
        "0" * 30 + "1.2.3.4",
        "9" * 30 + ".2.3.4",
    ]
    docs = [*enumerate(texts), (0, texts[0]), (1, "x@y.z"), (None, "at 10.0.0.1")]
    rows = records(
        find_personal_data(
            support.with_conflicting_columns(corpus(spark, docs), "spans")
        )
    )
    assert len(rows) == len(docs)
    assert all(get_spans(row) == find_seed_spans(row["text"]) for row in rows)
    support.assert_conflicting_columns_preserved(rows)
    assert find_personal_data(corpus(spark, [])).collect() == []


def test_handles_long_repetitive_text_and_many_matches(spark):
    prefixes = [
        "7" * 300_000,
        "a" * 300_000,
        "1 " * 150_000,
        "a." * 150_000,
        "+1" + " " * 300_000,
    ]
    docs = [
        *((i, f"{prefix} x@y.z") for i, prefix in enumerate(prefixes)),
        (9, "a@b.co " * 20_000),
    ]
    rows = index_by_doc_id(find_personal_data(corpus(spark, docs)))
    for i, prefix in enumerate(prefixes):
        assert get_spans(rows[i]) == [("email", len(prefix) + 1, len(prefix) + 6)]
    assert get_spans(rows[9]) == [("email", 7 * i, 7 * i + 6) for i in range(20_000)]


def test_bootstraps_new_patterns_from_discovered_identifiers(spark):
    texts = [f"Please call me at +1 202 555 01{n:02}." for n in range(60)]
    texts += [f"Or call me at 555-01{n:02}." for n in range(14)]
    texts += [f"Her hotline is 555-01{n:02}." for n in range(14)]
    texts += ["Our hotline is 0800/555099.", "The order 555-7777 ships."]
    docs_df = corpus(spark, enumerate(texts))

    one_pass, three_passes = (
        index_by_doc_id(find_personal_data(docs_df, passes)) for passes in (1, 3)
    )
    assert get_spans(one_pass[60], seed=False) == [("phone", 14, 22)]
    assert one_pass[88]["spans"] == []
    assert get_spans(three_passes[88], seed=False) == [("phone", 15, 26)]
    assert 0.8 <= three_passes[88]["spans"][0]["confidence"] < 1
    assert three_passes[89]["spans"] == []
    assert len(three_passes[0]["spans"]) == 1


def test_preserves_spans_for_skewed_patterns_and_identifiers(spark, monkeypatch):
    monkeypatch.setattr("ordermill.operators.skew.MIN_SHARE_ROWS", 5)
    texts = [f"Please call me at +1 202 555 01{n:02}." for n in range(60)]
    texts += ["Or call me at 555-0100."] * 40
    # The local number matches on its own, but not when attached to the card number.
    mixed_pii = "555-0100, 4111 1111 1111 1111/555-0100, a@b.co; "
    texts += [mixed_pii * 10_000, "Or call me at 4111 1111 1111 1111/555-0100."]
    rows = index_by_doc_id(find_personal_data(corpus(spark, enumerate(texts))))

    assert all(
        get_spans(rows[i]) == find_seed_spans(text) for i, text in enumerate(texts)
    )
    assert all(
        get_spans(rows[i], seed=False) == [("phone", 14, 22)] for i in range(60, 100)
    )
    starts = range(0, len(texts[100]), len(mixed_pii))
    assert get_spans(rows[100], seed=False) == [
        ("phone", start, start + 8) for start in starts
    ]
    assert get_spans(rows[101], seed=False) == []


def test_redaction_handles_overlapping_spans(spark):
    texts = ["é a@b.co, 1.2.3.4", "1.2.3.4@b.co!", "clean", None]
    annotated_df = find_personal_data(corpus(spark, enumerate(texts)))
    rows = index_by_doc_id(
        annotated_df.withColumn("text", redact_spans(F.col("text"), F.col("spans")))
    )
    assert [rows[i]["text"] for i in range(4)] == [
        "é <email>, <ip>",
        "<ip><email>!",
        "clean",
        None,
    ]
