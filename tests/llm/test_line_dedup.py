"""Tests for line deduplication across batches, index compaction and restart recovery."""

from __future__ import annotations

import pytest

from ordermill.llm.line_dedup import LineIndex, dedupe_lines
from ordermill.sources import buckets, files
from tests.llm import support
from tests.llm.support import index_by_doc_id, corpus, records
from tests.support import Stopped, get_physical_plan, inject_failure, values

FOOTER = "Shared footer"


@pytest.mark.parametrize("batches", [1, 5])
def test_keeps_duplicate_line_only_for_lowest_doc_id(spark, batches):
    cases = {
        -4: (f"{FOOTER}\nnine char\n{FOOTER}\nÉlan of ten", None),
        2: (
            "own line one\n \tSHARED footer\r\nnine char\n",
            "own line one\nnine char\n",
        ),
        3: (f"{FOOTER}\n{FOOTER}", ""),
        5: (f"élan of ten\n\u00a0{FOOTER}\n" + "😀" * 9, None),
        8: ("😀" * 9 + "\nÉLAN OF TEN", "😀" * 9),
    }
    docs_df = corpus(spark, [(i, text) for i, (text, _) in cases.items()])
    rows = index_by_doc_id(dedupe_lines(docs_df, batches=batches))
    for i, (text, expected) in cases.items():
        assert rows[i]["text"] == (text if expected is None else expected)
        assert rows[i]["n_lines"] == text.count("\n") + 1
    assert [rows[i]["dropped_lines"] for i in cases] == [[], [1], [0, 1], [], [1]]


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"line number {n}" for n in range(60_000))
    unchanged = [
        *enumerate(support.EDGE_CASE_TEXTS),
        (20, FOOTER),
        (20, FOOTER),
        (20, f"a\n{FOOTER}"),
    ]
    docs = [
        *unchanged,
        (21, long_text),
        (22, f"{long_text}\nend"),
        (None, f"b\n{FOOTER}"),
    ]
    deduped_df = dedupe_lines(
        support.with_conflicting_columns(corpus(spark, docs), "n_lines")
    )
    assert values(deduped_df, "doc_id", "text") == [
        *unchanged,
        (21, long_text),
        (22, "end"),
        (None, "b"),
    ]
    support.assert_conflicting_columns_preserved(records(deduped_df))
    assert dedupe_lines(corpus(spark, [])).collect() == []


def test_compacts_full_levels_without_losing_lines(spark, tmp_path):
    level_sizes = []
    for batch in range(5):
        index = LineIndex(spark, str(tmp_path), runs_per_level=2)
        text = "\n".join(f"line of batch {n}" for n in range(batch + 1))
        deduped_df = index.dedupe(batch, corpus(spark, [(-batch, text)]))
        assert values(deduped_df, "text") == [f"line of batch {batch}"]
        level_sizes.append([len(level) for level in index.levels(batch)])
    assert level_sizes == [[1], [2], [1, 1], [2, 1], [1, 0, 1]]


def test_batch_retry_after_failure_is_idempotent(spark, tmp_path, monkeypatch):
    index = LineIndex(spark, str(tmp_path))
    docs_df = corpus(spark, [(1, FOOTER), (2, FOOTER)])
    inject_failure(monkeypatch, files, "publish_text")
    with pytest.raises(Stopped):
        index.dedupe(0, docs_df)
    for _ in range(2):
        assert values(index.dedupe(0, docs_df), "doc_id", "text") == [
            (1, FOOTER),
            (2, ""),
        ]
    with pytest.raises(ValueError, match="Batch 1"):
        index.dedupe(2, docs_df)


def test_batch_join_does_not_shuffle_or_sort_index_runs(spark, tmp_path, monkeypatch):
    plans, original_write = [], buckets.write_bucketed

    def capture_plan_and_write(df, *args):
        plans.append(get_physical_plan(df).split("\n\n")[0])
        original_write(df, *args)

    monkeypatch.setattr(buckets, "write_bucketed", capture_plan_and_write)
    docs_df = spark.range(5).selectExpr("id AS doc_id", f"'{FOOTER}' AS text")
    for batch in range(3):
        LineIndex(spark, str(tmp_path)).dedupe(batch, docs_df)
    assert [
        plans[-1].count(node) for node in ("SortMergeJoin", "Exchange", "Sort (")
    ] == [2, 1, 1]
