"""Tests for the HMM language model against brute-force path enumeration and a unigram baseline."""

from __future__ import annotations

import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermill.llm import queries
from ordermill.llm.hmm import HiddenMarkovModel
from ordermill.llm.language_model import encode_corpus, score, score_documents, train
from tests.llm import support
from tests.llm.support import corpus, records


def tokens_of(text):
    return [*support.split_words(text), None]


def assert_unigram_stats(rows, texts, training_texts):
    counts = Counter(token for text in training_texts for token in tokens_of(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for row, tokens in zip(rows, map(tokens_of, texts), strict=True):
        expected_counts = (
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == expected_counts
        unigram_score = math.fsum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        assert row["base_score"] == pytest.approx(unigram_score, rel=1e-9)
        assert -math.inf < row["score"] <= 0


def test_forward_backward_matches_path_enumeration():
    rng = np.random.default_rng(3)
    transitions = rng.dirichlet(np.ones(3), 4)
    model = HiddenMarkovModel(
        transitions[0], transitions[1:], rng.dirichlet(np.ones(4), 3).T
    )
    sequences = [[2], [0, 3, 3, 1, 2], [1, 1, 0]]
    log_likelihoods = []
    counts = np.zeros((8, 3))
    for symbols in sequences:
        weighted_counts = np.zeros_like(counts)
        total_prob = 0.0
        for path in itertools.product(range(3), repeat=len(symbols)):
            row_indices = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in symbols),
            ]
            path_prob = np.vstack([transitions, model.emission])[
                row_indices, path * 2
            ].prod()
            np.add.at(weighted_counts, (row_indices, path * 2), path_prob)
            total_prob += path_prob
        log_likelihoods.append(math.log10(total_prob))
        counts += weighted_counts / total_prob
    flat_symbols = np.concatenate(sequences)
    offsets = np.array([0, 1, 6, 9])
    np.testing.assert_allclose(
        model.log10_likelihoods(flat_symbols, offsets), log_likelihoods
    )
    np.testing.assert_allclose(model.expected_counts(flat_symbols, offsets), counts)


def test_query_counts_tokens_and_outperforms_unigrams_on_held_out_set(
    spark, sample_data
):
    docs = dict(support.read_documents(sample_data))
    held_out_ids = {i for i in docs if zlib.crc32(str(i).encode()) % 10 == 0}
    rows = records(queries.language_model_scores(spark, sample_data))
    assert {row["doc_id"] for row in rows if row["held_out"]} == held_out_ids
    texts = [docs[row["doc_id"]] for row in rows]
    assert_unigram_stats(rows, texts, [docs[i] for i in docs.keys() - held_out_ids])
    held_out_rows = [row for row in rows if row["held_out"]]
    gain = sum(row["score"] - row["base_score"] for row in held_out_rows)
    assert gain / sum(row["n_tokens"] for row in held_out_rows) > 0.1


def test_score_is_log_probability_and_improves_with_training(spark):
    rng = random.Random(4)
    topics = [["sun", "sea", "xand", "yand"], ["tax", "law", "zand"]]
    texts = [" ".join(rng.choices(topics[i % 2], k=40)) for i in range(30)]
    docs_df = corpus(
        spark, [*enumerate(texts), *enumerate(sum(topics, ["new"]), 100), (200, "")]
    )
    encoded = encode_corpus(docs_df, F.col("doc_id") >= 100, common_words=2)
    untrained = train(encoded, 2, 0)
    model = train(encoded, 2, 4)
    np.testing.assert_allclose(model.emission.sum(axis=0), 1)
    before, after = (
        {row.key.doc_id: row.score for row in score(encoded, hmm).collect()}
        for hmm in (untrained, model)
    )
    assert sum(after[i] - before[i] for i in range(30)) > 100

    # The probabilities of all one-word texts sum to P(any non-end token, then the end token).
    (end_emission,) = model.emission[encoded.symbol_counts == 30]
    assert 10 ** after[200] == pytest.approx(model.initial @ end_emission)
    one_word_prob = (
        (model.initial * (1 - end_emission)) @ model.transition @ end_emission
    )
    assert sum(10 ** after[i] for i in range(100, 108)) == pytest.approx(one_word_prob)


def test_handles_edge_case_rows(spark):
    texts = [
        *support.EDGE_CASE_TEXTS,
        support.generate_text(random.Random(1), 40_000),
        "X x y",
    ]
    docs = [*enumerate(texts), (9, "X x y"), (9, "z"), (None, "x unseen")]
    input_df = support.with_conflicting_columns(corpus(spark, docs), "score")
    rows = records(score_documents(input_df, F.col("doc_id") < 0, passes=1))
    assert len(rows) == len(docs)
    assert_unigram_stats(
        rows, [row["text"] for row in rows], [text for _, text in docs[:-1]]
    )
    support.assert_conflicting_columns_preserved(rows)


def test_handles_empty_training_set(spark):
    (row,) = score_documents(
        corpus(spark, [(1, "a b")]), F.lit(True), passes=1
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert row.score == pytest.approx(0)
    assert score_documents(corpus(spark, []), F.lit(False), passes=1).collect() == []
