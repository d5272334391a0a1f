"""End-to-end tests that corpus pipeline stages chain correctly and retain clean documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from ordermill.llm.corpus import DOCUMENT_COLUMNS, read_table
from ordermill.sources.literals import create_small_dataframe
from ordermill.sources.scratch import materialize
from tests.llm import support
from tests.llm.support import index_by_doc_id, corpus, generate_text, records

rng = random.Random(13)
ITEM = generate_text(rng, 30)
FOOTER = generate_text(rng, 6)
CLEAN_DOCS = {i: generate_text(rng, 5 * i) for i in range(60)}
# The junk and toxic documents are synthetic test data.
JUNK_DOCS = {i: generate_text(rng, 50).replace(" ", "$$$ ") for i in range(100, 115)}
TOXIC_DOCS = {
    i: f"{generate_text(rng, i - 190)} nitwit {generate_text(rng, 90)}"
    for i in range(200, 215)
}
INJECTED_DOCS = {
    300: f"{generate_text(rng, 80)}\n{FOOTER}",
    301: f"{generate_text(rng, 80)}\n{FOOTER}",
    302: f"{CLEAN_DOCS[50]} more",
    303: f"{generate_text(rng, 40)} {ITEM} {generate_text(rng, 40)}",
    304: None,
    305: generate_text(rng, 30_000),
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs_df = corpus(
        spark,
        [
            *(CLEAN_DOCS | JUNK_DOCS | TOXIC_DOCS | INJECTED_DOCS).items(),
            (7, CLEAN_DOCS[7]),
        ],
    ).selectExpr(
        "*",
        "if(doc_id % 2 = 0, 'xx', NULL) AS lang",
        "if(doc_id % 3 = 0, NULL, 'web') AS source",
        "bigint(len(text)) AS n_chars",
    )
    labels = [
        {"doc_id": i, "quality": int(i not in JUNK_DOCS), "toxic": int(i in TOXIC_DOCS)}
        for i in CLEAN_DOCS | JUNK_DOCS | TOXIC_DOCS
        if i % 5 != 4
    ]
    tables = {
        "documents": support.with_conflicting_columns(
            docs_df, "kept", "leaks", "dropped_lines"
        ),
        "labels": create_small_dataframe(
            spark, labels, "doc_id long, quality int, toxic int"
        ),
        "benchmark": corpus(spark, [(1, ITEM), (2, None)]).toDF("item_id", "text"),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_drops_expected_documents(spark, data_dir):
    docs_df, dropped_ids = (
        read_table(spark, data_dir, "documents").select(*DOCUMENT_COLUMNS),
        [],
    )
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        input_df = support.with_conflicting_columns(
            docs_df, "kept", "leaks", "dropped_lines"
        )
        output_df = materialize(stage(spark, input_df, data_dir), name)
        assert output_df.dtypes == docs_df.dtypes
        dropped_ids.append(
            {r["doc_id"] for r in records(docs_df)}
            - {r["doc_id"] for r in records(output_df)}
        )
        docs_df = output_df
    assert dropped_ids == [JUNK_DOCS.keys() | TOXIC_DOCS.keys(), set(), {302}, {303}]
    assert docs_df.filter("NOT n_chars <=> len(text)").isEmpty()


def test_pipeline_encodes_cleaned_texts(spark, data_dir):
    texts = CLEAN_DOCS | INJECTED_DOCS | {301: INJECTED_DOCS[301].split("\n")[0]}
    rows = index_by_doc_id(corpus_pipeline.run(spark, data_dir))
    assert {i: row["decoded_sha256"] for i, row in rows.items()} == {
        i: support.sha256(text or "")
        for i, text in texts.items()
        if i not in (302, 303)
    }


def test_empty_input_produces_empty_output(spark, data_dir):
    empty_df = read_table(spark, data_dir, "documents").limit(0)
    assert all(
        stage(spark, empty_df, data_dir).isEmpty()
        for _, stage in corpus_pipeline.PIPELINE_STAGES
    )
