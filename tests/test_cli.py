"""End-to-end CLI tests. Input files are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import pytest

from ordermill.cli import main
from ordermill.plans.quarantine import quarantine_table
from ordermill.schema import HEADER_LINE
from ordermill.sources.datasets import RAW_ORDERS
from ordermill.sources.export import read_export
from tests.support import make_csv_line, order, write_landing_file, values, write_data


def test_end_to_end_setup_failed_load_rollback_and_export(
    spark, landing, tmp_path, capsys
):
    table_dir = f"{tmp_path}/orders"
    legacy_orders_path = RAW_ORDERS.path(
        write_data(tmp_path / "old", raw_orders=[order(1)])
    )
    write_landing_file(
        landing, 2, "sales.csv", HEADER_LINE, make_csv_line(2, sales=23.456)
    )
    write_landing_file(landing, 3, "sales.csv", "nonsense")

    options = ["--from-parquet", legacy_orders_path, "--buckets", "2", "--lookups"]
    assert main(["setup", table_dir, *options]) == 0
    assert main(["load", str(landing), table_dir, "--run-date", "2025-07-02"]) == 0
    assert main(["load", str(landing), table_dir, "--run-date", "2025-07-03"]) == 1
    assert main(["compact", table_dir]) == 0
    for command, expected_output in (
        (["runs", table_dir], "malformed_file"),
        (
            ["sql", table_dir, "SELECT total_revenue FROM sales.monthly_summary"],
            "123.46",
        ),
        (["dashboard", table_dir], "123.46"),
        (["unloaded", table_dir], "drop_date=2025-07-03/sales.csv"),
        (["lookup", table_dir, "order_date", "2024-03-01"], "23.456"),
        (["erase", table_dir, "--cutoff", "2024-01-01"], f"{table_dir}/cleaned"),
        (["star", table_dir, f"{tmp_path}/star"], ""),
    ):
        capsys.readouterr()
        assert main(command) == 0
        assert expected_output in capsys.readouterr().out

    assert main(["rollback", table_dir, "--to", "2025-07-01"]) == 0
    assert main(["export", table_dir, f"{tmp_path}/csv"]) == 0
    assert values(read_export(spark, f"{tmp_path}/csv"), "row_id") == [1]


def test_quarantine_load_tolerates_invalid_records_but_fails_on_malformed_files(
    table, landing
):
    command = ["load", str(landing), table.path, "--quarantine"]
    write_landing_file(
        landing,
        2,
        "b.csv",
        HEADER_LINE,
        make_csv_line(1, quantity=2),
        make_csv_line(2, ship_date="soon"),
    )
    write_landing_file(landing, 2, "a.csv", "nonsense")
    with pytest.raises(ValueError, match="a.csv"):
        main(command)

    write_landing_file(
        landing, 2, "a.csv", HEADER_LINE, make_csv_line(3), make_csv_line(1, quantity=9)
    )
    assert main(command) == main(command) == 0
    assert values(table.read(), "row_id", "quantity") == [(1, 2), (3, 1)]
    quarantined_rows = values(quarantine_table(table).read(), "record_no", "reason")
    assert quarantined_rows == [(4, "ship_date:bad_date")]


def test_named_query_writes_full_result(spark, awkward_data, tmp_path):
    assert (
        main(["query", awkward_data, "data_quality", "--output", f"{tmp_path}/out"])
        == 0
    )
    assert values(spark.read.parquet(f"{tmp_path}/out"), "total_rows") == [300]


def test_nonexistent_table_path_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        main(["dashboard", f"{tmp_path}/ordres"])
    assert not any(tmp_path.iterdir())


def test_nonexistent_landing_path_raises_and_leaves_table_unchanged(
    spark, table, tmp_path
):
    for command in ("load", "reload"):
        with pytest.raises(FileNotFoundError):
            main([command, f"{tmp_path}/lnading", table.path])
    assert table.current().number == 0
