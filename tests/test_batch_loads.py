"""Tests for batch and quarantine loads: validation, reruns, rollback and the stored summary."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from ordermill.plans import validate
from ordermill.plans.erasure import erase_inactive_customers
from ordermill.plans.load import (
    InvalidRowPolicy,
    batch_log,
    load_batches,
    rerun_batch,
    validate_batches,
)
from ordermill.plans.migrate import import_orders
from ordermill.plans.quarantine import load_with_quarantine, quarantine_table
from ordermill.plans.recovery import simulate_crash_recovery, roll_back
from ordermill.plans.summary import StoredDailySummary
from ordermill.reports.views import daily_summary
from ordermill.schema import FIELD_NAMES
from ordermill.session import session_settings
from ordermill.sources.lookup import TableLookups
from ordermill.sources.table import StoredTable
from tests.support import (
    Stopped,
    assert_same_rows,
    landed,
    create_landed_df,
    nightly_run_timestamp,
    order,
    create_orders_df,
    get_physical_plan,
    staged,
    create_staged_df,
    inject_failure,
    values,
)


@pytest.fixture
def batches(spark):
    return create_staged_df(
        spark,
        staged(1, 2, postal_code="UNKNOWN"),
        staged(2, 2),
        staged(2, 3, quantity=9, order_date="2024-03-02"),
        staged(3, 3, order_id="O-2"),
        staged(1, 4, order_date="2024-03-02"),
        staged(3, 4, order_date="2024-03-03"),
    )


@pytest.mark.parametrize(
    "row, reason",
    [(staged(7, 3, city=None), "unfit_row"), (staged(3, 3), "duplicate_key")],
)
def test_invalid_batch_is_rejected_atomically_and_blocks_later_batches(
    spark, table, batches, row, reason
):
    loads = load_batches(table, batches.union(create_staged_df(spark, row)))
    outcomes = [(load.batch_at, load.status, load.reason, load.rows) for load in loads]
    assert outcomes == [
        (nightly_run_timestamp(2), "loaded", None, 2),
        (nightly_run_timestamp(3), "failed", reason, 3),
        (nightly_run_timestamp(4), "blocked", None, 2),
    ]
    assert (
        values(batch_log(table).read(), "batch_at", "status", "reason", "batch_rows")
        == outcomes
    )
    rows = values(table.read(), "row_id", "postal_code", "loaded_at")
    assert rows == [
        (1, None, nightly_run_timestamp(2)),
        (2, "01234", nightly_run_timestamp(2)),
    ]


def test_loaded_batches_are_skipped_and_forced_rerun_only_updates_timestamps(
    table, batches
):
    load_batches(table, batches)
    rows_before = values(table.read(), *FIELD_NAMES)
    assert load_batches(table, batches) == []
    rerun_batch(
        table, batches, nightly_run_timestamp(4), run_at=nightly_run_timestamp(5)
    )
    assert values(table.read(), *FIELD_NAMES) == rows_before
    assert values(table.read(), "loaded_at") == [
        nightly_run_timestamp(3),
        nightly_run_timestamp(5),
        nightly_run_timestamp(5),
    ]


def test_validation_checks_table_state_after_each_batch(spark, table, monkeypatch):
    monkeypatch.setattr(validate, "MAX_STEPS", 3)
    rows = [
        staged(1, 2, order_date=None),
        staged(2, 3),
        staged(1, 4),
        staged(3, 5, sales=-200),
    ]
    loads = load_batches(table, create_staged_df(spark, *rows), InvalidRowPolicy.KEEP)
    validate_batches(table, loads)
    assert [(load.status, load.reason, load.figures.table_rows) for load in loads] == [
        ("failed", "null_dates", 1),
        ("failed", "null_dates", 2),
        ("loaded", None, 2),
        ("failed", "revenue", 3),
    ]
    assert loads[2].figures.failed_check(expected_rows=3) == "row_count"


def test_rollback_restores_overwritten_rows_and_allows_reloading_batches(
    table, batches
):
    load_batches(table, batches)
    roll_back(table, nightly_run_timestamp(3) - dt.timedelta(seconds=1))
    rows = values(table.read(), "row_id", "quantity", "loaded_at")
    assert rows == [(1, 1, nightly_run_timestamp(2)), (2, 1, nightly_run_timestamp(2))]
    assert values(batch_log(table).read(), "status") == [
        "loaded",
        "rolled_back",
        "rolled_back",
    ]
    assert [load.batch_at for load in load_batches(table, batches)] == [
        nightly_run_timestamp(3),
        nightly_run_timestamp(4),
    ]
    roll_back(table, nightly_run_timestamp(1))
    assert table.read().isEmpty()


def test_late_or_changed_batch_loads_without_overwriting_newer_rows(
    spark, table, batches
):
    load_batches(table, batches)
    late_df = create_staged_df(
        spark, staged(1, 1, quantity=7), staged(8, 1, quantity=7), staged(9, 3)
    )
    loads = load_batches(table, batches.union(late_df))
    assert [load.batch_at for load in loads] == [
        nightly_run_timestamp(1),
        nightly_run_timestamp(3),
    ]
    assert values(table.read(), "row_id", "quantity", "loaded_at") == [
        (1, 1, nightly_run_timestamp(4)),
        (2, 9, nightly_run_timestamp(3)),
        (3, 1, nightly_run_timestamp(4)),
        (8, 7, nightly_run_timestamp(1)),
        (9, 1, nightly_run_timestamp(3)),
    ]


def test_crash_recovery_simulation_fails_inside_parquet_writer(
    table, batches, monkeypatch
):
    write_errors = []
    original_stage_each = StoredTable.stage_each

    def stage_each_spy(*args, **kwargs):
        try:
            return original_stage_each(*args, **kwargs)
        except Py4JJavaError as error:
            write_errors.append(str(error))
            raise

    monkeypatch.setattr(StoredTable, "stage_each", stage_each_spy)
    phases = values(
        simulate_crash_recovery(table, batches), "phase", "row_count", "last_loaded_at"
    )
    assert phases == [
        ("restarted", 3, nightly_run_timestamp(4)),
        ("stopped", 3, nightly_run_timestamp(3)),
    ]
    assert len(write_errors) == 1 and "ParquetWriteSupport.write" in write_errors[0]
    success_flags = [
        (directory / "_SUCCESS").exists()
        for directory in Path(table.path, "data").iterdir()
    ]
    assert sorted(success_flags) == [False, True, True]


def test_rollback_after_quarantine_load_preserves_earlier_drops(spark, table):
    landed_df = create_landed_df(
        spark, landed(1, 2, 1), landed(2, 3, 2), landed(3, 4, 1, quantity=4)
    )
    load_with_quarantine(table, landed_df)
    roll_back(table, dt.datetime(2025, 7, 3, 12))
    assert values(table.read(), "row_id", "quantity") == [(1, 1), (2, 1)]


def test_lookups_stay_consistent_after_load_rollback_and_compaction(
    spark, table, batches
):
    lookups = TableLookups(table)
    first_of_march = dt.date(2024, 3, 1)
    table.upsert(create_orders_df(spark, order(1), order(5)))
    with pytest.raises(ValueError, match="not set up"):
        lookups.find("order_id", "O-1")
    lookups.set_up()
    load_batches(table, batches)
    assert values(lookups.find("order_date", first_of_march), "row_id") == [5]
    assert lookups.find("order_id", "O-2").isEmpty()
    roll_back(table, nightly_run_timestamp(3))
    assert values(lookups.find("order_id", "O-2"), "row_id") == [3]
    table.compact()
    assert values(lookups.find("order_date", first_of_march), "row_id") == [1, 3, 5]


def test_erasure_removes_pii_from_all_table_versions_and_files(spark, table, tmp_path):
    inactive_customer = {
        "customer_id": "C-9",
        "customer_name": "Bo Gone",
        "order_date": "2023-01-01",
    }
    create_orders_df(spark, order(1), order(2, **inactive_customer)).write.parquet(
        f"{tmp_path}/given"
    )
    initial_version = table.adopt(f"{tmp_path}/given")
    TableLookups(table).set_up()
    load_batches(
        table, create_staged_df(spark, staged(2, 2), staged(3, 2, **inactive_customer))
    )

    paths_to_purge = erase_inactive_customers(table, dt.date(2024, 3, 1))

    assert (
        paths_to_purge == [f"file:{tmp_path}/given"] and (tmp_path / "given").exists()
    )
    columns = ["row_id", "customer_name", "postal_code"]
    assert values(table.read(initial_version), *columns) == [
        (1, "Ann Lee", "01234"),
        (2, "ERASED", None),
    ]
    assert values(TableLookups(table).find("customer_id", "C-9"), *columns) == [
        (3, "ERASED", None)
    ]
    arrow_tables = (
        pq.ParquetFile(file).read() for file in Path(table.path).rglob("*.parquet")
    )
    assert not any(
        "Bo Gone" in str(arrow_table.to_pydict()) for arrow_table in arrow_tables
    )
    assert erase_inactive_customers(table, dt.date(2024, 3, 1)) == []
    roll_back(table, nightly_run_timestamp(1))
    assert values(table.read(), "customer_name") == ["Ann Lee", "ERASED"]


def test_stored_summary_stays_consistent_when_order_dates_change(spark, table, batches):
    summary = StoredDailySummary(table)
    summary.load(batches)
    assert values(summary.read(), "order_date") == [
        dt.date(2024, 3, 2),
        dt.date(2024, 3, 3),
    ]
    assert_same_rows(summary.read().toArrow(), daily_summary(table.read()).toArrow())

    table.upsert(create_orders_df(spark, order(8)))
    summary.load(create_staged_df(spark, staged(9, 5)))
    assert_same_rows(summary.read().toArrow(), daily_summary(table.read()).toArrow())


def test_quarantine_stores_raw_invalid_records_exactly_once(spark, table, monkeypatch):
    landed_df = create_landed_df(
        spark,
        landed(1, 2, 1),
        landed(2, 2, 1, city="NA", discount="100"),
        landed(3, 3, 2),
    )
    inject_failure(monkeypatch, StoredTable, "publish", call=2)
    with pytest.raises(Stopped):
        load_with_quarantine(table, landed_df)

    outcome = load_with_quarantine(table, landed_df)

    assert (outcome.loaded_rows, outcome.failed_check) == (2, None)
    assert load_with_quarantine(table, landed_df) is None
    assert values(quarantine_table(table).read(), "record_no", "city", "reason") == [
        (2, "NA", "city:missing, discount:out_of_range")
    ]


def test_table_reads_without_shuffle_after_large_quarantine_load(
    spark, table, tmp_path
):
    create_orders_df(spark, order(1), order(2)).write.parquet(f"{tmp_path}/given")
    table.adopt(f"{tmp_path}/given")
    landed_df = create_landed_df(
        spark,
        landed(1, 2, 2, quantity=2),
        landed(2, 2, 3, quantity=2),
        landed(3, 3, 3, quantity=3),
        landed(4, 4, 2, city="NA"),
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        outcome = load_with_quarantine(table, landed_df)
        assert ") Exchange" not in get_physical_plan(table.read())
        assert values(table.read(), "row_id", "quantity") == [(1, 1), (2, 2), (3, 3)]
        assert (outcome.loaded_rows, outcome.figures.table_rows) == (2, 3)
        assert values(quarantine_table(table).read(), "record_no") == [4]
        assert load_with_quarantine(table, landed_df) is None
        roll_back(table, dt.datetime(2025, 7, 2, 12))
        assert values(table.read(), "row_id", "quantity") == [(1, 1), (2, 2), (3, 2)]


def test_import_is_rejected_atomically_on_constraint_violation(spark, table):
    with pytest.raises(ValueError, match=r"city not_null \(1\), row_id unique \(1\)"):
        import_orders(
            table, create_orders_df(spark, order(1), order(1), order(2, city=None))
        )
    import_orders(
        table, create_orders_df(spark, order(1), order(2)).drop("sales", "loaded_at")
    )
    assert values(table.read().dropna(), "row_id", "sales") == [(1, 0), (2, 0)]
    with pytest.raises(ValueError, match="not empty"):
        import_orders(table, create_orders_df(spark, order(3)))
