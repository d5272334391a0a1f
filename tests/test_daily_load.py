"""Tests for the daily load, full reload and release check, using synthetic CSV files."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from ordermill.plans.arrivals import unloaded_files
from ordermill.plans.daily import latest_runs, run_daily_load, run_log
from ordermill.plans.recovery import roll_back
from ordermill.plans.release import check_release
from ordermill.plans.reload import reload_table
from ordermill.schema import HEADER_LINE
from ordermill.session import session_settings
from ordermill.sources.table import StoredTable
from ordermill.warehouse import Warehouse
from tests.support import (
    Stopped,
    make_csv_line,
    july_date,
    order,
    create_orders_df,
    get_physical_plan,
    inject_failure,
    write_landing_file,
    values,
)

COUNT_COLUMNS = [
    "raw_rows",
    "clean_rows",
    "inserted_rows",
    "updated_rows",
    "table_rows",
]


@pytest.fixture
def run(spark, landing, table):
    return lambda day=31: run_daily_load(
        spark, str(landing), table.path, july_date(day)
    )


@pytest.fixture
def two_drops(landing):
    write_landing_file(landing, 2, "b.csv", HEADER_LINE, make_csv_line(1, quantity=2))
    write_landing_file(
        landing, 2, "a.csv", HEADER_LINE, make_csv_line(2), make_csv_line(1, quantity=9)
    )
    write_landing_file(
        landing, 3, "a.csv", HEADER_LINE, make_csv_line(2, quantity=3), make_csv_line(3)
    )


def assert_both_drops_are_loaded(table):
    july_2 = dt.datetime(2025, 7, 2)
    july_3 = dt.datetime(2025, 7, 3)
    rows = values(table.read(), "row_id", "quantity", "loaded_at")
    assert rows == [(1, 2, july_2), (2, 3, july_3), (3, 1, july_3)]
    assert values(
        latest_runs(table.spark, table.path), "drop_date", "status", *COUNT_COLUMNS
    ) == [
        (july_date(2), "loaded", 3, 2, 2, 0, 2),
        (july_date(3), "loaded", 2, 2, 1, 1, 3),
    ]


def test_loads_drops_incrementally_up_to_run_date(run, table, two_drops):
    assert [drop.drop_date for drop in run(2)] == [july_date(2)]
    assert [drop.drop_date for drop in run(3)] == [july_date(3)]
    version = table.current()
    assert run(3) == []
    assert table.current() == version
    assert_both_drops_are_loaded(table)


@pytest.mark.parametrize(
    "call", [1, 2, 3], ids=["first_drop", "second_drop", "run_log"]
)
def test_rerun_recovers_from_failure_before_any_commit(
    run, table, two_drops, monkeypatch, call
):
    inject_failure(monkeypatch, StoredTable, "publish", call)
    with pytest.raises(Stopped):
        run()
    assert table.read().count() == (0, 2, 3)[call - 1]
    run()
    assert_both_drops_are_loaded(table)


@pytest.mark.parametrize(
    "records, reason",
    [
        ([make_csv_line("x", order_date="soon")], "malformed_file"),
        (
            [make_csv_line(5, quantity="x", sales=0, profit=0), make_csv_line(5)],
            "malformed_file",
        ),
        ([], "no_records"),
        ([make_csv_line(5, ship_date="soon", sales=0, profit=0)], "bad_date"),
        ([make_csv_line(5, order_date="soon"), make_csv_line(5, city="")], "bad_date"),
        ([make_csv_line(5), make_csv_line(6, discount="inf")], "unfit_row"),
    ],
)
def test_invalid_drop_commits_nothing_and_blocks_later_drops(
    run, landing, table, records, reason
):
    write_landing_file(landing, 2, "a.csv", HEADER_LINE, *records)
    write_landing_file(landing, 3, "a.csv", HEADER_LINE, make_csv_line(1))
    results = [(drop.status, drop.reason) for drop in run()]
    assert results == [("failed", reason), ("blocked", None)]
    assert table.current().number == 0


def test_corrected_drop_unblocks_later_drops(run, landing, table, two_drops):
    write_landing_file(landing, 2, "c.csv", "nonsense")
    write_landing_file(landing, 2, "_draft.csv", HEADER_LINE, make_csv_line(7))
    (landing / "README.txt").write_text("not a drop")
    assert not any(drop.succeeded for drop in run())
    assert not list(Path(table.path).glob("cleaned/*"))
    skipped = [("README.txt", "stray"), ("drop_date=2025-07-02/_draft.csv", "hidden")]
    assert values(unloaded_files(table).read(), "path", "reason") == [
        *skipped,
        *((f"drop_date=2025-07-02/{name}.csv", "failed") for name in "abc"),
        ("drop_date=2025-07-03/a.csv", "blocked"),
    ]
    write_landing_file(landing, 2, "c.csv", HEADER_LINE)
    assert all(drop.succeeded for drop in run())
    assert_both_drops_are_loaded(table)
    assert values(unloaded_files(table).read(), "path", "reason") == skipped


def test_loads_late_and_replaced_files_without_overwriting_newer_rows(
    run, landing, table
):
    write_landing_file(landing, 3, "a.csv", HEADER_LINE, make_csv_line(1, quantity=3))
    write_landing_file(
        landing,
        4,
        "a.csv",
        HEADER_LINE,
        make_csv_line(2, quantity=4),
        make_csv_line(3, quantity=4),
    )
    write_landing_file(landing, 5, "a.csv", HEADER_LINE, make_csv_line(3, quantity=5))
    run()
    write_landing_file(
        landing,
        2,
        "a.csv",
        HEADER_LINE,
        make_csv_line(1, quantity=2),
        make_csv_line(4, quantity=2),
    )
    write_landing_file(
        landing,
        3,
        "b.csv",
        HEADER_LINE,
        make_csv_line(2, quantity=3),
        make_csv_line(5, quantity=3),
    )
    write_landing_file(
        landing,
        4,
        "a.csv",
        HEADER_LINE,
        make_csv_line(2, quantity=9),
        make_csv_line(3, quantity=9),
    )

    results = [
        (drop.drop_date.day, drop.inserted_rows, drop.updated_rows) for drop in run()
    ]

    assert results == [(2, 1, 0), (3, 1, 1), (4, 0, 1)]
    assert values(table.read(), "row_id", "quantity") == [
        (1, 3),
        (2, 9),
        (3, 5),
        (4, 2),
        (5, 3),
    ]
    assert run() == []


def test_large_loads_are_validated_and_compared_without_shuffling_the_table(
    spark, run, landing, table, tmp_path
):
    create_orders_df(spark, order(1), order(2), order(3)).write.parquet(
        f"{tmp_path}/given"
    )
    table.adopt(f"{tmp_path}/given")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        write_landing_file(
            landing, 3, "a.csv", HEADER_LINE, make_csv_line(2, quantity=3)
        )
        run()
        previous_version = table.current()
        write_landing_file(
            landing,
            2,
            "a.csv",
            HEADER_LINE,
            *(make_csv_line(row_id, quantity=2) for row_id in (2, 3, 4)),
        )
        (late_drop,) = run()

        assert (
            late_drop.inserted_rows,
            late_drop.updated_rows,
            late_drop.figures.table_rows,
        ) == (1, 1, 4)
        states = table.read_states(previous_version, table.current().segments[-1:])
        assert ") Exchange" not in get_physical_plan(states)
        comparison_df = table.read_with_earlier(previous_version, "old")
        assert ") Exchange" not in get_physical_plan(comparison_df)
        quantities = values(comparison_df, "row_id", "old.quantity", "quantity")
        assert quantities == [(1, 1, 1), (2, 3, 3), (3, 1, 2), (4, None, 2)]


def test_run_log_counts_zero_value_and_duplicate_rows_separately(
    spark, run, landing, table
):
    zero_line = make_csv_line(1, sales=0, profit=0)
    write_landing_file(
        landing,
        2,
        "a.csv",
        HEADER_LINE,
        make_csv_line(1),
        zero_line,
        zero_line,
        make_csv_line(2),
        make_csv_line(2),
    )
    run()
    metric_columns = [
        "raw_rows",
        "zero_rows",
        "duplicate_rows",
        "clean_rows",
        "removed_pct",
    ]
    assert values(run_log(spark, table.path).read(), *metric_columns) == [
        (5, 2, 1, 2, 60)
    ]
    (cleaned_path,) = Path(table.path).glob("cleaned/*")
    assert values(spark.read.parquet(str(cleaned_path)), "row_id") == [1, 2]


def test_catalog_views_reflect_loads_and_rollbacks_across_sessions(
    spark, run, table, two_drops
):
    reader_session = spark.newSession()

    def query_metrics():
        months = reader_session.sql(
            "SELECT * FROM sales.monthly_summary ORDER BY month DESC LIMIT 6"
        )
        return (
            months.first().total_units,
            reader_session.sql("SELECT * FROM sales.data_quality").first().total_rows,
            reader_session.sql(
                "SELECT total_revenue FROM sales.category_performance"
            ).first()[0],
            spark.sql("SELECT total_rows FROM data_quality").first()[0],
        )

    Warehouse.set_up(spark, table.path)
    run()
    assert query_metrics() == (6, 3, 300, 3)
    roll_back(table, dt.datetime(2025, 7, 2, 12))
    assert query_metrics() == (3, 2, 200, 2)
    statuses = values(latest_runs(spark, table.path), "drop_date", "status")
    assert statuses == [(july_date(2), "loaded"), (july_date(3), "rolled_back")]


def test_late_file_after_reload_does_not_overwrite_newer_rows(
    run, landing, table, two_drops
):
    reload_table(table, str(landing))
    write_landing_file(
        landing,
        2,
        "c.csv",
        HEADER_LINE,
        make_csv_line(2, quantity=7),
        make_csv_line(4, quantity=7),
    )
    run()
    assert values(table.read(), "row_id", "quantity") == [
        (1, 2),
        (2, 3),
        (3, 1),
        (4, 7),
    ]


def test_non_utf8_file_fails_its_drop(run, landing):
    path = write_landing_file(
        landing, 2, "a.csv", HEADER_LINE, make_csv_line(1, customer_name="Renée")
    )
    path.write_bytes(path.read_text().encode("latin-1"))
    assert [(drop.status, drop.reason) for drop in run()] == [
        ("failed", "malformed_file")
    ]


def test_failed_validation_is_recorded_without_rollback_or_blocking(
    run, landing, table
):
    write_landing_file(
        landing,
        2,
        "a.csv",
        HEADER_LINE,
        make_csv_line(1, city="x" * 101),
        make_csv_line(1, sales=-5),
    )
    write_landing_file(
        landing, 3, "a.csv", HEADER_LINE, make_csv_line(2, sales=0, profit=0)
    )
    write_landing_file(landing, 4, "a.csv", HEADER_LINE, make_csv_line(3))
    assert [(drop.status, drop.clean_rows, drop.failed_check) for drop in run()] == [
        ("loaded", 1, "revenue"),
        ("loaded", 0, "revenue"),
        ("loaded", 1, None),
    ]
    assert values(table.read(), "row_id") == [1, 3]


def test_reload_overwrites_table_and_reports_skipped_data(spark, run, landing, table):
    table.upsert(create_orders_df(spark, order(99)))
    write_landing_file(
        landing,
        2,
        "a.csv",
        HEADER_LINE,
        make_csv_line(1),
        make_csv_line(2, ship_date="soon"),
    )
    write_landing_file(landing, 3, "a.csv", HEADER_LINE, make_csv_line(3), "nonsense")

    result = reload_table(table, str(landing))

    assert values(table.read(), "row_id") == [1]
    assert values(result.skipped_files, "drop_date", "file_name") == [
        (july_date(3), "a.csv")
    ]
    assert result.records_left_out == 1
    assert run() == []


def test_release_requires_all_checks_to_pass(spark, landing, two_drops, tmp_path):
    assert check_release(spark, str(landing), f"{tmp_path}/one", min_rows=3).passed
    release = check_release(spark, str(landing), f"{tmp_path}/two", min_rows=4)
    assert [check.check_name for check in release.checks if not check.passed] == [
        "row_count"
    ]
    assert not release.passed
    with pytest.raises(ValueError, match="fresh warehouse"):
        check_release(spark, str(landing), f"{tmp_path}/two")
