"""Tests for substring deduplication against a brute-force reference, and sorted run merging."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm import queries, sorted_runs
from ordermill.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm import support
from tests.llm.support import index_by_doc_id, corpus, records
from tests.support import get_physical_plan


def deduplicate_brute_force(docs, length):
    """Return each document's removed spans and retained bytes, deduplicating in input order."""
    seen, results = set(), []
    for _, text in docs:
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        spans = [match.span() for match in re.finditer(b"\1+", removed_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removed_mask)
                    if not is_removed
                ),
            )
        )
    return results


def get_dedup_result(row):
    return [(span["start"], span["end"]) for span in row["removed"]], row["kept"]


@settings(database=None, deadline=None)
@given(st.lists(st.lists(st.tuples(*[st.sampled_from([0, 1, 255])] * 5)), max_size=9))
def test_front_coded_runs_merge_in_order_with_common_prefix_lengths(runs):
    decoded_runs = []
    for run in runs:
        rows = np.array(run, np.uint8).reshape(-1, 5)
        rows = rows[sorted_runs.argsort_byte_rows(rows)]
        prefix_lengths = sorted_runs.common_prefix_lengths(rows)
        suffixes = sorted_runs.front_code(rows, prefix_lengths).tobytes()
        decoded_runs.append(
            sorted_runs.decode_run(suffixes, prefix_lengths.tolist(), 5)
        )
    merged = list(sorted_runs.merge_runs(decoded_runs))
    sorted_records = sorted(bytes(record) for run in runs for record in run)
    expected_lengths = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_records], sorted_records)
    ]
    assert [entry[:2] for entry in merged] == list(
        zip(sorted_records, expected_lengths)
    )
    assert all(tuple(record) in runs[run_index] for record, _, run_index in merged)


def test_query_matches_brute_force(spark, sample_data):
    docs = sorted(support.read_documents(sample_data))
    rows = index_by_doc_id(queries.suffix_dedup(spark, sample_data))
    for (i, text), (spans, retained_bytes) in zip(
        docs, deduplicate_brute_force(docs, 100)
    ):
        size = len(text.encode())
        expected = [
            i,
            size,
            size - len(retained_bytes),
            len(spans),
            support.sha256(retained_bytes),
        ]
        assert list(rows[i].values()) == expected


@pytest.mark.parametrize(
    ("length", "bucket_records"), [(100, 150_000), (12, 60), (5, 10_000)]
)
def test_deduplicates_random_shared_fragments(spark, length, bucket_records):
    rng = random.Random(length)
    source = "".join(rng.choices("abé\0", k=6 * length))

    def generate_fragment():
        start = rng.randrange(len(source))
        candidates = (
            source[start : start + rng.randint(1, 2 * length)],
            "xy"[: rng.randint(1, 2)] * length,
        )
        return rng.choices(candidates, (9, 1))[0]

    docs = [
        (i, "".join(generate_fragment() for _ in range(rng.randint(1, 6))))
        for i in range(-20, 100)
    ]
    deduped_df = remove_duplicate_substrings(
        corpus(spark, docs), length, block_bytes=5000, bucket_records=bucket_records
    )
    rows = index_by_doc_id(deduped_df)
    assert [get_dedup_result(rows[i]) for i, _ in docs] == deduplicate_brute_force(
        docs, length
    )
    assert get_physical_plan(deduped_df).count("Bucketed: true") == 2


def test_handles_edge_case_rows(spark):
    text = support.generate_text(random.Random(8), 40_000)
    ordered_docs = [
        *enumerate(
            [*support.EDGE_CASE_TEXTS, "a" * 200_000, "b" * 100, "b" * 99, "b", text]
        )
    ]
    ordered_docs += [
        (20, text[::-1]),
        (20, text[::-1]),
        (None, f"start {text[500:900]} end"),
    ]
    input_df = support.with_conflicting_columns(corpus(spark, ordered_docs), "kept")
    rows = records(remove_duplicate_substrings(input_df))
    expected = zip(
        (i for i, _ in ordered_docs), deduplicate_brute_force(ordered_docs, 100)
    )
    assert sorted(
        ((row["doc_id"], get_dedup_result(row)) for row in rows), key=str
    ) == sorted(expected, key=str)
    support.assert_conflicting_columns_preserved(rows)
    assert remove_duplicate_substrings(corpus(spark, [])).collect() == []
