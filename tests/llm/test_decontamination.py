"""Tests for block-max WAND search and benchmark contamination detection."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from ordermill.llm import queries
from ordermill.llm.decontamination import mark_leaks, split_questions_and_answers
from ordermill.llm.wand import BlockMaxIndex, bm25_weights
from ordermill.sources.literals import create_small_dataframe
from tests.llm import support
from tests.llm.support import index_by_doc_id, corpus, generate_text, records
from tests.support import values


def create_benchmark_df(spark, *items):
    rows = (dict(zip(("item_id", "question", "answer"), item)) for item in items)
    return create_small_dataframe(
        spark, rows, "item_id long, question string, answer string"
    )


def get_leaked_item_ids(row):
    return [leak["item_id"] for leak in row["leaks"]]


@pytest.mark.parametrize("block", [1, 4, 64])
def test_search_matches_exhaustive_scoring(block):
    rng = np.random.default_rng(block)
    counts = rng.poisson(rng.uniform(0.02, 0.8, (40, 1)), (40, 500))
    terms, items = np.nonzero(counts)
    weights = np.zeros(counts.shape)
    weights[terms, items] = bm25_weights(terms, items, counts[terms, items])
    index = BlockMaxIndex(terms, items, weights[terms, items], block)
    for _ in range(40):
        query, threshold = rng.choice(
            40, rng.integers(1, 12), replace=False
        ), rng.uniform(0.5, 8)
        scores = weights[query].sum(axis=0)
        expected = {item: scores[item] for item in np.flatnonzero(scores >= threshold)}
        assert dict(index.search(query, threshold)) == pytest.approx(expected)


def test_bm25_weights_match_hand_computed_values():
    weights = bm25_weights(
        np.array([0, 0, 1]), np.array([0, 1, 1]), np.array([1, 2, 1])
    )
    expected = [
        np.log(1.2) * 2.2 / 1.75,
        np.log(1.2) * 4.4 / 3.65,
        np.log(2) * 2.2 / 2.65,
    ]
    np.testing.assert_allclose(weights, expected)


def test_query_flags_exactly_the_contaminated_documents(spark, sample_data):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    items = pq.read_table(f"{sample_data}/benchmark.parquet")["text"].to_pylist()
    benchmark_ngrams = set().union(*map(extract_ngrams, items))
    expected = {
        i: bool(extract_ngrams(text) & benchmark_ngrams)
        for i, text in support.read_documents(sample_data)
    }
    rows = index_by_doc_id(queries.benchmark_leaks(spark, sample_data))
    assert any(expected.values())
    assert {i: row["contaminated"] for i, row in rows.items()} == expected


@pytest.mark.parametrize("index_bytes", [1 << 20, 1000])
def test_leak_requires_normalized_ngram_overlap(spark, index_bytes):
    rng = random.Random(7)
    question = generate_text(rng, 10)
    answer = generate_text(rng, 8)
    essay = generate_text(rng, 400).split()
    benchmark_df = create_benchmark_df(
        spark, (1, f"{question}?", answer), (2, " ".join(essay), None)
    )
    cases = [
        (f"{question}? {answer}", [1]),
        (
            f"** {question.title().replace('Ss', 'ß')}\nAnswer: {answer.replace(' ', ', ')}",
            [1],
        ),
        (question, []),
        (answer, []),
        (" ".join(reversed(f"{question} {answer}".split())), []),
        (" ".join(essay[200:212]), []),
        *[(" ".join(essay[200:213]), [2])] * 70,
        (f"{' '.join(essay)} {question} {answer}", [1, 2]),
    ]
    docs = [
        (i, f"{generate_text(rng, 50 + i)} {text} {generate_text(rng, 99)}")
        for i, (text, _) in enumerate(cases)
    ]
    rows = index_by_doc_id(
        mark_leaks(corpus(spark, docs), benchmark_df, index_bytes=index_bytes)
    )
    assert [get_leaked_item_ids(rows[i]) for i in range(len(cases))] == [
        expected for _, expected in cases
    ]
    assert rows[len(cases) - 1]["leaks"][1]["question_overlap"] == 1


def test_handles_edge_case_rows(spark):
    item = (3, "which river is longest", "the made-up one")
    benchmark_df = create_benchmark_df(spark, (1, None, None), (2, "x", ""), item, item)
    leak = "Which river is longest? The made-up one."
    docs = [
        *enumerate(support.EDGE_CASE_TEXTS),
        (None, leak),
        *[(9, "word " * 900_000 + leak)] * 2,
    ]
    input_df = support.with_conflicting_columns(corpus(spark, docs), "leaks")
    rows = records(mark_leaks(input_df, benchmark_df))
    detected_leaks = [
        (row["doc_id"], get_leaked_item_ids(row)) for row in rows if row["leaks"]
    ]
    assert len(rows) == len(docs)
    assert sorted(detected_leaks, key=str) == [
        (5, [2]),
        (9, [3]),
        (9, [3]),
        (None, [3]),
    ]
    support.assert_conflicting_columns_preserved(rows)
    assert not any(
        row["leaks"]
        for row in records(mark_leaks(input_df, create_benchmark_df(spark)))
    )
    assert mark_leaks(corpus(spark, []), benchmark_df).collect() == []


def test_splits_plain_text_items_into_question_and_answer(spark):
    texts_df = corpus(
        spark, enumerate(["Why? How so? Thus.", "a b\nc d e f", "Why?", None])
    )
    assert values(
        split_questions_and_answers(texts_df.toDF("item_id", "text")),
        "question",
        "answer",
    ) == [
        ("", ""),
        ("Why?", ""),
        ("Why? How so?", "Thus."),
        ("a b c d", "e f"),
    ]
