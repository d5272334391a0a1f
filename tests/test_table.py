"""Tests for StoredTable and scratch storage."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from ordermill.session import session_settings
from ordermill.sources import files
from ordermill.sources.scratch import materialize, temporary_dir
from ordermill.sources.table import MAX_SEGMENTS, ConcurrentWriteError, StoredTable
from tests.support import get_physical_plan, values


@pytest.fixture
def rows(spark):
    def create_df(start, stop, value):
        ids_df = spark.range(start, stop, numPartitions=1)
        return ids_df.selectExpr("id", f"CAST({value} AS bigint) AS value")

    return create_df


@pytest.fixture
def reopen(spark, tmp_path, rows):
    """Open a new table instance to simulate a separate job. The path contains glob characters."""
    schema = rows(0, 0, 0).schema.toNullable()
    return lambda key=("id",): StoredTable(
        spark, f"{tmp_path}/a table [1]", schema, key
    )


@pytest.fixture
def shuffles(spark, monkeypatch):
    """Count shuffles per bucketed write, with broadcast joins disabled to simulate large tables."""
    counts = []
    original_save = DataFrameWriter.saveAsTable

    def save_and_count_shuffles(writer, *args, **options):
        counts.append(get_physical_plan(writer._df).count(") Exchange"))
        original_save(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "saveAsTable", save_and_count_shuffles)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield counts


def content(rows):
    return values(rows, "id", "value")


def test_upsert_replaces_matched_rows_and_keeps_unmatched_rows(reopen, rows):
    table = reopen()
    assert content(table.read()) == []
    for start, stop, value in ((0, 3, 1), (2, 5, 2), (1, 4, "NULL")):
        table.upsert(rows(start, stop, value))
    assert content(reopen().read()) == [(0, 1), (1, None), (2, None), (3, None), (4, 2)]


def test_table_without_key_appends_and_compacts_small_segments(reopen, rows):
    table = reopen(key=())
    for _ in range(MAX_SEGMENTS + 1):
        table.upsert(rows(0, 1, 1))
        table.compact_if_due()
    assert content(table.read()) == [(0, 1)] * (MAX_SEGMENTS + 1)
    assert len(table.current().segments) == 2


def test_uncommitted_writes_are_not_visible(reopen, rows):
    table = reopen()
    table.upsert(rows(0, 2, 1))
    table.stage(rows(0, 9, 2))
    with pytest.raises(PySparkException):
        table.upsert(rows(0, 9, "if(id < 8, 3, raise_error('disk full'))"))
    assert content(reopen().read()) == [(0, 1), (1, 1)]


def test_reader_snapshot_is_isolated_from_concurrent_writes(reopen, rows):
    table = reopen()
    table.upsert(rows(0, 1, 1))
    snapshot_df = table.read()
    reopen().replace(rows(5, 6, 2))
    assert content(snapshot_df) == [(0, 1)]
    assert content(table.read()) == [(5, 2)]


def test_restore_reverts_rows_and_marks(reopen, rows):
    table = reopen()
    first_version = table.upsert(rows(0, 1, 1), {"step": 1})
    table.upsert(rows(0, 2, 2), {"step": 2})
    table.compact()
    table.restore(first_version)
    assert (content(table.read()), table.mark("step")) == ([(0, 1)], 1)


def test_publishing_existing_version_fails(spark, tmp_path):
    files.publish_text(spark, f"{tmp_path}/1.json", "first")
    with pytest.raises(FileExistsError):
        files.publish_text(spark, f"{tmp_path}/1.json", "second")
    assert files.read_text(spark, f"{tmp_path}/1.json") == "first"


def test_only_one_concurrent_publish_succeeds(spark, tmp_path):
    with ThreadPoolExecutor(8) as pool:
        for version in range(10):
            path = f"{tmp_path}/{version}.json"
            futures = [
                pool.submit(files.publish_text, spark, path, str(n)) for n in range(8)
            ]
            succeeded = [
                str(n) for n, future in enumerate(futures) if not future.exception()
            ]
            assert succeeded == [files.read_text(spark, path)]


def test_conflicting_commit_raises_concurrent_write_error(reopen, rows):
    slow_writer, fast_writer = reopen(), reopen()
    with slow_writer.writing():
        segment = slow_writer.stage(rows(0, 1, 1))
        fast_writer.upsert(rows(0, 1, 2))
        with pytest.raises(ConcurrentWriteError):
            slow_writer.publish(segment)
    assert content(reopen().read()) == [(0, 2)]


def test_discard_does_not_delete_user_provided_directory(spark, tmp_path):
    assert not files.discard(spark, str(tmp_path))
    assert tmp_path.exists()


def test_small_upserts_are_compacted_without_rewriting_large_segment(reopen, rows):
    table = reopen()
    (large_segment,) = table.upsert(rows(0, 20_000, "xxhash64(id)")).segments
    for step in range(MAX_SEGMENTS):
        table.upsert(rows(step, step + 2, step), {"step": step})
        table.compact_if_due()
    base_segment, *deltas = table.current().segments
    assert (base_segment, len(deltas), table.mark("step")) == (
        large_segment,
        1,
        MAX_SEGMENTS - 1,
    )
    assert table.read().count() == 20_000
    assert content(table.read().filter("id < 3")) == [(0, 0), (1, 1), (2, 2)]


def test_large_upserts_trigger_bucketing_then_infrequent_rewrites(
    reopen, rows, monkeypatch
):
    monkeypatch.setattr("ordermill.sources.table.SMALL_UPSERTS_BYTES", 5_000)
    table, layouts = reopen(), []
    for step, size in enumerate([50_000, 10, 1_000, 1_000, 30_000]):
        table.upsert(rows(0, size, f"if(id = 0, {step}, xxhash64(id))"))
        table.compact_if_due()
        layouts.append([bool(segment.buckets) for segment in table.current().segments])
    assert layouts == [[False], [False, False], [True], [True, True], [True]]
    assert (table.read().count(), content(table.read().filter("id = 0"))) == (
        50_000,
        [(0, 4)],
    )


def test_reads_bucketed_table_without_shuffle_or_sort(spark, tmp_path, rows):
    table = StoredTable(spark, f"{tmp_path}/it's a table", rows(0, 0, 0).schema, ["id"])
    table.upsert(rows(0, 100, 1))
    table.compact(buckets=4)
    table.upsert(rows(99, 101, 2))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merged_df = table.read()
        assert get_physical_plan(merged_df).count(") Exchange") == 0
        assert ") Sort" not in get_physical_plan(merged_df)
        assert content(merged_df) == [(key, 1 if key < 99 else 2) for key in range(101)]
        table.upsert(rows(100, 102, 3))
        for merged_df in (table.read(), spark.sql(table.select_statement())):
            assert ") Exchange" not in get_physical_plan(merged_df)
            assert content(merged_df)[-3:] == [(99, 2), (100, 3), (101, 3)]
        assert (
            get_physical_plan(table.beside(rows(0, 5, 0), "old")).count(") Exchange")
            == 1
        )


def test_compaction_avoids_shuffle_and_removes_temporary_files(reopen, rows, shuffles):
    table = reopen()
    for start, stop, value in ((0, 4, 1), (2, 6, 2), (0, 0, 3), (3, 5, "NULL")):
        table.upsert(rows(start, stop, value))
    for buckets in (3, 3, 2):
        table.upsert(rows(0, 1, buckets))
        shuffles.clear()
        assert [segment.buckets for segment in table.compact(buckets).segments] == [
            buckets
        ]
        assert content(table.read()) == [
            (0, buckets),
            (1, 1),
            (2, 2),
            (3, None),
            (4, None),
            (5, 2),
        ]
        assert set(shuffles) == {0}
    assert len(list(Path(table.path, "data").iterdir())) == table.current().number


def test_bucketing_shuffles_once_when_file_limit_would_be_exceeded(
    reopen, rows, shuffles, monkeypatch
):
    monkeypatch.setattr("ordermill.sources.buckets._MAX_FILES", 1)
    table = reopen()
    table.upsert(rows(0, 2, 1))
    upsert_version = table.upsert(rows(1, 3, 2), {"step": 2})
    table.bucket_if_due(row_count=1)
    assert shuffles == [1]
    assert content(table.read()) == [(0, 1), (1, 2), (2, 2)]
    assert (table.current().changed_in, table.mark("step")) == (
        upsert_version.number,
        2,
    )


def test_bucketing_is_skipped_for_small_row_count(reopen, rows):
    table = reopen()
    version = table.upsert(rows(0, 2, 1))
    table.bucket_if_due(row_count=1_000)
    assert table.current() == version


def test_large_batch_is_staged_into_buckets_without_shuffle(reopen, rows, shuffles):
    table, batch_df = reopen(), rows(1, 4, "id % 2")
    table.upsert(rows(0, 2, 9))
    table.bucket_if_due(row_count=3)
    staged = table.stage_each(batch_df, batch_df.value, [1, 2, 0], row_count=3)
    assert [values(table.read_segments([segment]), "id") for segment in staged] == [
        [1, 3],
        [],
        [2],
    ]
    assert {segment.buckets for segment in staged} == {
        table.current().segments[0].buckets
    }
    assert shuffles == [0, 0]
    assert len(list(Path(table.path, "data").iterdir())) == 3


def test_rows_join_to_earlier_version_across_compaction_and_restore(reopen, rows):
    table = reopen()

    def compare_with(version):
        return values(table.read_with_earlier(version, "old"), "id", "value", "old")

    empty_version = table.current()
    first_version = table.upsert(rows(0, 2, 1))
    assert compare_with(empty_version) == [(0, 1, None), (1, 1, None)]
    assert compare_with(first_version) == [(0, 1, (0, 1)), (1, 1, (1, 1))]
    table.upsert(rows(1, 3, "NULL"))
    table.compact()
    last_version = table.upsert(rows(2, 3, 3))
    assert compare_with(first_version) == [
        (0, 1, (0, 1)),
        (1, None, (1, 1)),
        (2, 3, None),
    ]
    table.restore(first_version)
    assert compare_with(last_version) == [(0, 1, (0, 1)), (1, 1, (1, None))]


def test_scratch_data_is_written_to_shared_checkpoint_dir(spark, rows):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in materialize(rows(0, 1, 1), "test").inputFiles()
    )
    with temporary_dir(spark, "test") as temp_dir:
        assert Path(temp_dir).is_dir() and Path(temp_dir).is_relative_to(checkpoint_dir)
    assert not Path(temp_dir).exists() and Path(checkpoint_dir).exists()
