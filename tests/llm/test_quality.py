"""Tests for quality classifier accuracy on held-out labels and shrinkage of site priors."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ordermill.llm import queries
from ordermill.llm.corpus import read_defect_labels, read_table
from ordermill.llm.quality import score_quality, parse_host_and_path
from ordermill.sources.literals import create_small_dataframe
from tests.llm import support
from tests.llm.support import index_by_doc_id, corpus, generate_text, records


def junk(rng):
    """Generate synthetic low-quality text."""
    return generate_text(rng, 40).replace(" ", "### ")


def create_labels_df(spark, labels):
    rows = ({"doc_id": i, "junk": is_junk} for i, is_junk in labels)
    return create_small_dataframe(spark, rows, "doc_id long, junk boolean")


def test_rejects_defects_and_keeps_clean_documents_in_held_out_set(spark, large_data):
    docs_df = read_table(spark, large_data, "documents")
    labels_df = read_defect_labels(spark, large_data)
    scored_df = score_quality(
        docs_df, labels_df.filter("doc_id % 3 > 0"), F.col("source"), F.col("lang")
    )
    held_out_df = scored_df.join(labels_df.filter("doc_id % 3 = 0"), "doc_id")
    predicates = ("NOT junk AND NOT toxic", "junk", "toxic")
    clean_keep_rate, junk_keep_rate, toxic_keep_rate = held_out_df.selectExpr(
        *(f"avg(if({predicate}, int(kept), NULL))" for predicate in predicates)
    ).first()
    assert clean_keep_rate > 0.995
    assert junk_keep_rate < 0.03
    assert toxic_keep_rate < 0.08


def test_query_scores_every_document(spark, sample_data):
    rows = index_by_doc_id(queries.quality_ratings(spark, sample_data))
    assert rows.keys() == dict(support.read_documents(sample_data)).keys()
    assert all(
        r["kept"] == (max(r["junk_risk"], r["toxic_risk"]) <= 0.5)
        for r in rows.values()
    )


def test_site_prior_decides_borderline_text_and_shrinks_for_small_sites(spark):
    rng = random.Random(11)
    borderline_text = generate_text(rng, 40).replace(" ", "### ", 17)
    pages = [("good.example/a", generate_text(rng, 40), False) for _ in range(100)]
    pages += [("mixed.example/news", generate_text(rng, 40), False) for _ in range(50)]
    pages += [("mixed.example/ads", junk(rng), True) for _ in range(50)]
    pages += [("bad.example/a", junk(rng), True) for _ in range(100)]
    sites = [
        "good.example/a",
        "mixed.example/news",
        "mixed.example/ads",
        "bad.example/new",
    ]
    pages += [
        (site, borderline_text, None)
        for site in (*sites, "new.example/a", "small.example/a")
    ]
    pages += [
        ("small.example/b", junk(rng), None),
        ("bad.example/a", generate_text(rng, 40), None),
    ]
    docs_df = create_small_dataframe(
        spark,
        (
            {"doc_id": i, "url": f"https://{s}/{i}", "text": t}
            for i, (s, t, _) in enumerate(pages)
        ),
        "doc_id long, url string, text string",
    )
    labels_df = create_labels_df(spark, enumerate(is_junk for _, _, is_junk in pages))
    rows = index_by_doc_id(
        score_quality(docs_df, labels_df, *parse_host_and_path(F.col("url")))
    )

    assert 0.1 < rows[300]["junk_evidence"] < 0.9
    assert [rows[i]["kept"] for i in range(300, 304)] == [True, True, False, False]
    assert rows[304]["junk_risk"] == pytest.approx(rows[304]["junk_evidence"])
    assert (
        rows[304]["junk_prior"]
        < rows[305]["junk_prior"]
        < 0.7
        < rows[303]["junk_prior"]
    )
    assert rows[307]["kept"]


def test_rejection_requires_multiple_unseen_forms_of_a_stem(spark):
    rng = random.Random(14)
    # The toxic term and its suffixes are synthetic test data.
    endings = [
        f"nitwit{i}a nitwit{i}b" if i % 5 == 0 else f"nit{i}a nit{i}b"
        for i in range(200)
    ]
    texts = [
        f"{generate_text(rng, 60)} {ending}"
        for ending in (*endings, "nitwit200a nit200b")
    ]
    labels_df = create_labels_df(spark, ((i, i % 5 == 0) for i in range(150)))
    rows = index_by_doc_id(
        score_quality(
            corpus(spark, enumerate(texts)), labels_df, F.lit("a"), F.lit("b")
        )
    )
    assert [i for i in range(150, 201) if not rows[i]["kept"]] == list(
        range(150, 200, 5)
    )


def test_handles_edge_case_rows(spark):
    rng = random.Random(12)
    training_docs = [
        (100 + i, junk(rng) if i % 4 == 0 else generate_text(rng, i)) for i in range(80)
    ]
    docs = [
        *enumerate(support.EDGE_CASE_TEXTS),
        *training_docs,
        training_docs[0],
        (None, junk(rng) * 9000),
    ]
    labels_df = create_labels_df(
        spark, [*((i, i % 4 == 0) for i, _ in training_docs), (0, None), (100, False)]
    )
    input_df = support.with_conflicting_columns(corpus(spark, docs), "kept", "host")
    site_cols = F.lit(None), F.col("doc_id") % 1
    rows = records(score_quality(input_df, labels_df, *site_cols))
    assert len(rows) == len(docs)
    assert all(row["kept"] == ("###" not in (row["text"] or "")) for row in rows)
    support.assert_conflicting_columns_preserved(rows)
    assert all(
        row["kept"]
        for row in records(
            score_quality(input_df, create_labels_df(spark, []), *site_cols)
        )
    )
    assert score_quality(corpus(spark, []), labels_df, *site_cols).collect() == []
