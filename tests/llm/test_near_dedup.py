"""Tests for near-duplicate components against an all-pairs comparison, with and without tiling."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from ordermill.llm import odd_sketch, queries
from ordermill.llm.near_dedup import mark_near_duplicates
from tests.llm import support
from tests.llm.support import index_by_doc_id, corpus, records
from tests.support import values


def compute_components_brute_force(docs, shingle_size, threshold_pct):
    shingles = {}
    for i, text in docs:
        words = support.split_words(text)
        shingles[i] = {
            tuple(words[k : k + shingle_size])
            for k in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    labels = {i: i for i in shingles}
    for (i, left), (j, right) in itertools.combinations(shingles.items(), 2):
        min_size, max_size = sorted((len(left), len(right)))
        if (
            min_size
            and 100 * min_size >= threshold_pct * max_size
            and labels[i] != labels[j]
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold_pct * (min_size + max_size - overlap):
                low, high = sorted((labels[i], labels[j]))
                labels = {
                    k: low if label == high else label for k, label in labels.items()
                }
    return {i: (len(shingles[i]), labels[i], labels[i] == i) for i in shingles}


def get_dedup_results(df):
    return {
        i: (r["n_shingles"], r["component_id"], r["kept"])
        for i, r in index_by_doc_id(df).items()
    }


def test_query_matches_brute_force(spark, sample_data):
    expected = compute_components_brute_force(
        support.read_documents(sample_data), 3, 85
    )
    assert get_dedup_results(queries.near_dedup(spark, sample_data)) == expected


@pytest.mark.parametrize("tile_rows", [25, 1000])
def test_clusters_transitive_near_duplicates(spark, monkeypatch, tile_rows):
    monkeypatch.setattr("ordermill.operators.skew.MIN_SHARE_ROWS", tile_rows)
    rng = random.Random(6)
    variants = [support.generate_text(rng, 150).split()]
    for _ in range(150):
        words = list(rng.choice(variants))
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = support.generate_text(rng, 1)
        variants.append(words)
    docs = list(zip(rng.sample(range(1000), len(variants)), map(" ".join, variants)))
    expected = compute_components_brute_force(docs, 5, 80)
    assert 5 < sum(is_kept for _, _, is_kept in expected.values()) < 50
    assert (
        get_dedup_results(
            mark_near_duplicates(corpus(spark, docs), tile_rows=tile_rows)
        )
        == expected
    )


def test_similarity_threshold_is_inclusive(spark):
    def build_text(prefix, num_words):
        return " ".join(f"{prefix}{n}" for n in range(num_words))

    docs_df = corpus(
        spark,
        enumerate(
            [
                build_text("a", 20),
                build_text("a", 17),
                build_text("b", 100),
                build_text("b", 84),
            ]
        ),
    )
    marked_df = mark_near_duplicates(docs_df, shingle_words=1, threshold=0.85)
    assert values(marked_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_handles_edge_case_rows(spark):
    long_text = support.generate_text(random.Random(2), 200_000)
    docs = [
        *enumerate(
            [
                *support.EDGE_CASE_TEXTS,
                "X",
                "x y",
                "x\ty ",
                long_text,
                f"{long_text} end",
            ]
        )
    ]
    expected = compute_components_brute_force(docs, 5, 80) | {None: (1, 5, False)}
    input_df = support.with_conflicting_columns(
        corpus(spark, [*docs, docs[5], (None, "x")]), "kept"
    )
    marked_df = mark_near_duplicates(input_df, once=True)
    assert get_dedup_results(marked_df) == expected
    support.assert_conflicting_columns_preserved(records(marked_df))
    assert mark_near_duplicates(corpus(spark, [])).collect() == []


def test_odd_sketches_estimate_high_similarities_without_bias():
    rng, estimates = np.random.default_rng(1), []
    for _ in range(300):
        shingles = rng.integers(0, 1 << 64, 1000, np.uint64)
        signatures = np.stack(
            [
                odd_sketch.compute_minhash_signature(subset)
                for subset in (shingles[50:], shingles[:-50])
            ]
        )
        sketches = odd_sketch.build_odd_sketches(signatures)
        estimates.append(odd_sketch.estimate_jaccard(sketches, sketches)[0, 1])
    assert np.mean(estimates) == pytest.approx(0.9, abs=0.005)
    assert np.std(estimates) < 0.025
    assert 0.75 < odd_sketch.similarity_lower_bound(0.9) < min(estimates)
