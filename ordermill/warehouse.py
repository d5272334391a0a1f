"""The warehouse: the stored orders table and its nine views, registered in the Spark catalog."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ordermill.reports.views import VIEWS
from ordermill.schema import ORDERS
from ordermill.sources import files
from ordermill.sources.datasets import RAW_ORDERS
from ordermill.sources.literals import sql_string_literal
from ordermill.sources.lookup import TableLookups
from ordermill.sources.scratch import new_scratch_dir
from ordermill.sources.table import StoredTable, Version

TABLE_NAME = "raw_orders"
SCHEMA_NAME = "sales"
_QUALIFIED_TABLE_NAME = f"{SCHEMA_NAME}.{TABLE_NAME}"
# Property on the catalog entry that records the directory of the underlying table.
_FOLDER_PROPERTY = "ordermill.folder"


class _OrdersTable(StoredTable):
    """Updates its lookups and catalog entry on every commit, regardless of which job writes."""

    def _write_version(self, version: Version) -> Version:
        TableLookups(self).cover(version)
        super()._write_version(version)
        refresh_catalog_entry(self)
        return version


def get_or_create_orders_table(spark: SparkSession, table_dir: str) -> StoredTable:
    """Return the orders table in ``table_dir``, keyed by ``row_id``; create it empty if missing."""
    return _OrdersTable(
        spark, table_dir, ORDERS, ["row_id"], ["order_date"], bucketed=True
    )


def refresh_catalog_entry(table: StoredTable) -> None:
    """If ``sales.raw_orders`` refers to this table, atomically point it at the current version."""
    if _is_registered_in_catalog(table):
        table.spark.sql(
            f"ALTER VIEW {_QUALIFIED_TABLE_NAME} AS {table.select_statement()}"
        )


def _is_registered_in_catalog(table: StoredTable) -> bool:
    spark = table.spark
    if not spark.catalog.tableExists(_QUALIFIED_TABLE_NAME):
        return False
    property_row = spark.sql(
        f"SHOW TBLPROPERTIES {_QUALIFIED_TABLE_NAME} ('{_FOLDER_PROPERTY}')"
    ).first()
    return property_row.value == files.qualify_path(spark, table.path)


def open_orders_table(spark: SparkSession, table_dir: str) -> StoredTable:
    """Open the orders table; raise if missing, so a mistyped path is not read as an empty table."""
    if not StoredTable.exists(spark, table_dir):
        raise FileNotFoundError(f"There is no order table in {table_dir}.")
    return get_or_create_orders_table(spark, table_dir)


def branch_orders_table(spark: SparkSession, data_dir: str) -> StoredTable:
    """Create a scratch orders table as a shallow clone of ``raw_orders`` in a data directory.

    Safe for trial loads: no data is copied, and the data directory is never modified.
    """
    table = get_or_create_orders_table(spark, new_scratch_dir(spark, "warehouse"))
    table.adopt(RAW_ORDERS.path(data_dir))
    return table


class Warehouse:
    """Registers an orders table and its views as persistent objects in the ``sales`` schema.

    Any session that shares the catalog can query them, and they reflect all writes to the table.
    The table's own session can also use unqualified names. A catalog holds one such warehouse at a
    time. Repeating the setup changes no data.
    """

    def __init__(self, table: StoredTable) -> None:
        self.table = table
        spark = table.spark
        # The schema holds only views, so nothing is ever written to its location.
        schema_location = sql_string_literal(
            files.qualify_path(spark, f"{table.path}/schema")
        )
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {SCHEMA_NAME} LOCATION {schema_location}"
        )
        self._take_name()
        for name, view in VIEWS.items():
            if not spark.catalog.tableExists(f"{SCHEMA_NAME}.{name}"):
                spark.sql(
                    f"CREATE VIEW {SCHEMA_NAME}.{name} AS {view.statement(_QUALIFIED_TABLE_NAME)}"
                )
        for name in (TABLE_NAME, *VIEWS):
            spark.sql(
                f"CREATE OR REPLACE TEMP VIEW {name} AS SELECT * FROM {SCHEMA_NAME}.{name}"
            )

    @classmethod
    def set_up(cls, spark: SparkSession, table_dir: str) -> Warehouse:
        """Create the orders table in ``table_dir`` if it does not exist, and define the views."""
        return cls(get_or_create_orders_table(spark, table_dir))

    def sql(
        self, statement: str, parameters: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Run a Spark SQL statement on the current table version, binding ``:name`` parameters."""
        if (
            not _is_registered_in_catalog(self.table)
            or self._named != self.table.current()
        ):
            self._take_name()
        return self.table.spark.sql(statement, dict(parameters or {}))

    def _take_name(self) -> None:
        spark, self._named = self.table.spark, self.table.current()
        select_sql = self.table.select_statement()
        table_dir = files.qualify_path(spark, self.table.path)
        ddl_command = (
            "ALTER" if spark.catalog.tableExists(_QUALIFIED_TABLE_NAME) else "CREATE"
        )
        spark.sql(f"{ddl_command} VIEW {_QUALIFIED_TABLE_NAME} AS {select_sql}")
        spark.sql(
            f"ALTER VIEW {_QUALIFIED_TABLE_NAME} SET TBLPROPERTIES ('{_FOLDER_PROPERTY}' = {sql_string_literal(table_dir)})"
        )

    def describe(self) -> DataFrame:
        """Query the table and each view by name and return its type, column count and row count."""
        summary_dfs = []
        for name in (TABLE_NAME, *VIEWS):
            df = self.sql(f"SELECT * FROM {name}")
            summary_dfs.append(
                df.selectExpr(
                    f"'{name}' AS object_name",
                    f"'{'view' if name in VIEWS else 'table'}' AS object_type",
                    f"{len(df.columns)} AS column_count",
                    "count(*) AS row_count",
                )
            )
        return reduce(DataFrame.union, summary_dfs)


def compute_control_totals(spark: SparkSession) -> DataFrame:
    """Return a row count and control total for the table and each view, read via the catalog."""
    sum_columns = {
        TABLE_NAME: "sales",
        **dict.fromkeys(VIEWS, "total_revenue"),
        "data_quality": "total_rows",
    }
    selects = (f"""SELECT '{SCHEMA_NAME}.{name}' AS object_name, count(*) AS row_count,
                   CAST(coalesce(sum({column}), 0) AS decimal(22,4)) AS total
            FROM {SCHEMA_NAME}.{name}""" for name, column in sum_columns.items())
    return spark.sql(" UNION ALL ".join(selects))
