"""Helpers for building small test inputs and comparing results. All test data is synthetic."""

from __future__ import annotations

import datetime as dt
import io
import itertools
import math
import os
import re
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from decimal import Decimal
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.schema import FIELD_NAMES, LANDED_RECORDS, ORDERS
from ordermill.sources.datasets import (
    LANDING_LINES,
    LANDING_ROWS,
    RAW_ORDERS,
    STAGED_ORDERS,
)
from ordermill.sources.literals import create_small_dataframe

DATASETS = (RAW_ORDERS, LANDING_LINES, LANDING_ROWS, STAGED_ORDERS)
Record = dict[str, Any]

_DEFAULT_STRING_VALUES = {
    "order_id": "O-1",
    "ship_mode": "Same Day",
    "customer_id": "C-1",
    "customer_name": "Ann Lee",
    "segment": "Consumer",
    "country": "Utopia",
    "city": "Oakton",
    "state": "Northshire",
    "postal_code": "01234",
    "region": "West",
    "product_id": "P-1",
    "category": "Technology",
    "sub_category": "Phones",
    "product_name": "Phone",
}


def get_sample_dir(name: str) -> str:
    """Return the directory of a sample dataset, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def july_date(day: int) -> dt.date:
    return dt.date(2025, 7, day)


def nightly_run_timestamp(day: int) -> dt.datetime:
    return dt.datetime(2025, 7, day, 0, 5)


def order(row_id: int, **overrides: Any) -> Record:
    """Build a warehouse row. Amounts may be numbers or strings, and dates may be ISO strings."""
    row = {
        "row_id": row_id,
        **_DEFAULT_STRING_VALUES,
        "order_date": "2024-03-01",
        "ship_date": "2024-03-04",
    }
    row |= {
        "sales": 100,
        "quantity": 1,
        "discount": 0,
        "profit": 10,
        "loaded_at": nightly_run_timestamp(1),
    }
    row |= overrides
    for name in ("sales", "discount", "profit"):
        row[name] = None if row[name] is None else Decimal(str(row[name]))
    for name in ("order_date", "ship_date"):
        row[name] = (
            dt.date.fromisoformat(row[name])
            if isinstance(row[name], str)
            else row[name]
        )
    return row


def staged(row_id: int, day: int, **overrides: Any) -> Record:
    """Build a cleaned, staged row for the nightly batch of the given day in July."""
    return order(row_id, **{"batch_at": nightly_run_timestamp(day), **overrides})


def landed(record_no: int, day: int, row_id: int | None, **overrides: Any) -> Record:
    """Build a parsed but uncleaned landing record for the given day in July."""
    return {
        "record_no": record_no,
        "drop_date": july_date(day),
        "row_id": row_id,
        **_DEFAULT_STRING_VALUES,
        "order_date": "3/1/2024",
        "ship_date": "3/4/2024",
        "sales": 100.0,
        "quantity": 1,
        "discount": "0",
        "profit": 10.0,
        **overrides,
    }


def create_orders_df(spark: SparkSession, *rows: Record) -> DataFrame:
    return create_small_dataframe(spark, rows, ORDERS)


def create_staged_df(spark: SparkSession, *rows: Record) -> DataFrame:
    return create_small_dataframe(spark, rows, STAGED_ORDERS.schema)


def create_landed_df(spark: SparkSession, *rows: Record) -> DataFrame:
    return create_small_dataframe(spark, rows, LANDED_RECORDS)


def make_csv_line(row_id: Any, **overrides: Any) -> str:
    """Build a CSV line in the default column order. Values are written as is, without quoting."""
    record = landed(0, 1, row_id, **overrides)
    return ",".join(str(record[name]) for name in FIELD_NAMES)


def make_landing_lines(day: int, file_name: str, *lines: str) -> list[Record]:
    """Build the ``landing_lines`` rows for one file. A newline in ``lines`` starts a new row."""
    return [
        {
            "drop_date": july_date(day),
            "file_name": file_name,
            "line_no": line_no,
            "line": line,
        }
        for line_no, line in enumerate("\n".join(lines).split("\n"), start=1)
    ]


def write_landing_file(
    landing_dir: Path, day: int, file_name: str, *lines: str
) -> Path:
    """Write a plain CSV file to the landing directory, as an upstream producer would."""
    path = landing_dir / f"drop_date={july_date(day)}" / file_name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return path


def write_data(data_dir: Path, **tables: Iterable[Mapping[str, Any]]) -> str:
    """Write every dataset to ``data_dir`` as Parquet. Datasets not in ``tables`` are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for dataset in DATASETS:
        rows = list(tables.get(dataset.name, ()))
        schema = to_arrow_schema(dataset.schema)
        pq.write_table(pa.Table.from_pylist(rows, schema), dataset.path(str(data_dir)))
    return str(data_dir)


def expected_rows(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the datasets in ``data_dir``."""
    with duckdb.connect() as connection:
        for dataset in DATASETS:
            path = dataset.path(data_dir)
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.read_parquet(files).create_view(dataset.name)
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


class Stopped(Exception):
    """Raised to simulate a killed job."""


def inject_failure(
    monkeypatch: pytest.MonkeyPatch, target: Any, name: str, call: int = 1
) -> None:
    """Patch a function to raise :class:`Stopped` on call number ``call``. Other calls run normally."""
    original = getattr(target, name)
    call_counter = itertools.count(1)

    def failing_wrapper(*args: Any, **kwargs: Any) -> Any:
        if next(call_counter) == call:
            raise Stopped
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, failing_wrapper)


def values(df: DataFrame, *columns: str) -> list[Any]:
    """Collect sorted values for a single column, or sorted tuples for multiple columns."""
    rows = sorted((tuple(row) for row in df.select(*columns).collect()), key=_sort_key)
    return rows if len(columns) > 1 else [value for (value,) in rows]


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, type families and rows (in any order), with a float tolerance."""
    assert actual.column_names == expected.column_names
    assert list(map(_get_type_family, actual.schema.types)) == list(
        map(_get_type_family, expected.schema.types)
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    sorted_tables = (
        sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_tables):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_result(df: DataFrame, schema: str, expected: list[tuple[Any, ...]]) -> None:
    """Assert ``df`` matches the DDL schema and expected rows, given as plain numbers and ISO dates."""

    def normalize(value: Any) -> Any:
        if isinstance(value, Decimal):
            return float(value)
        return value.isoformat() if type(value) is dt.date else value

    assert df.schema.simpleString() == StructType.fromDDL(schema).simpleString()
    actual = sorted((tuple(map(normalize, row)) for row in df.collect()), key=_sort_key)
    assert len(actual) == len(expected), actual
    for actual_row, expected_row in zip(actual, sorted(expected, key=_sort_key)):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _get_type_family(dtype: pa.DataType) -> str:
    """Return the base type name, since integer and decimal widths differ between engines."""
    return re.match("[a-z]+", str(dtype).removeprefix("large_"))[0]


def _values_match(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return got == wanted


def _sort_key(row: tuple[Any, ...]) -> list[tuple[bool, Any]]:
    return [(value is None, 0 if value is None else value) for value in row]
