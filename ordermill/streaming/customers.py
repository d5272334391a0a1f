"""Customer lifetime value, updated incrementally from a stream of order lines.

An exact distinct order count requires retaining every order key indefinitely. The keys are stored
in a bucketed table rather than in streaming state, so that a micro-batch shuffles only its own
orders and customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from ordermill.functions.measures import exact_sum
from ordermill.sources.scratch import store, temporary_dir
from ordermill.sources.table import StoredTable
from ordermill.streaming.runner import MicroBatch, start_stream

# Required columns of the input stream.
CUSTOMER_VALUE_INPUT = (
    *("row_id", "order_id", "order_date", "customer_id", "customer_name", "segment"),
    *("quantity", "sales", "profit"),
)
_ORDER = ["customer_id", "order_id"]
_ORDER_SCHEMA = "customer_id string, order_id string"
_CUSTOMER_SCHEMA = """
    customer_id string,
    latest struct<order_date:date, row_id:bigint, customer_name:string, segment:string>,
    order_count bigint, total_items bigint, total_sales decimal(22,4), total_profit decimal(22,4),
    first_order date
"""


class StreamingCustomerValue:
    """Maintains two tables under ``path``: ``customers`` (metrics) and ``orders`` (seen keys)."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.customers, self.orders = (
            StoredTable(
                spark, f"{path}/{name}", StructType.fromDDL(schema), key, bucketed=True
            )
            for name, schema, key in (
                ("customers", _CUSTOMER_SCHEMA, ["customer_id"]),
                ("orders", _ORDER_SCHEMA, _ORDER),
            )
        )

    def start(self, lines: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a streaming query over new order lines, which may arrive out of order."""
        return start_stream(lines, self._update, f"{self.path}/checkpoint", every)

    def read(self) -> DataFrame:
        """Return each customer's metrics, with the name and segment of their latest order line."""
        return self.customers.read().selectExpr(
            "customer_id",
            "latest.customer_name",
            "latest.segment",
            "* EXCEPT (customer_id, latest)",
            "latest.order_date AS last_order",
        )

    def _update(self, lines: DataFrame, batch: MicroBatch) -> None:
        line_metrics_df = lines.selectExpr(
            *_ORDER,
            "struct(order_date, row_id, customer_name, segment) AS latest",
            "0 AS order_count",
            "quantity AS total_items",
            "sales AS total_sales",
            "profit AS total_profit",
            "order_date AS first_order",
        )
        orders_df = self.orders.beside(_add_up(line_metrics_df, *_ORDER), "seen")
        with temporary_dir(self.spark, "value") as work_dir:
            counted_df = orders_df.withColumn(
                "order_count", F.isnull("seen").cast("bigint")
            )
            orders_df = store(counted_df.drop("seen"), f"{work_dir}/orders")
            delta_df = _add_up(orders_df, "customer_id")
            existing_df = (
                self.customers.beside(delta_df, "old")
                .filter("old IS NOT NULL")
                .select("old.*")
            )
            batch.upsert(
                self.customers,
                _add_up(existing_df.unionByName(delta_df), "customer_id"),
            )
            batch.upsert(self.orders, orders_df.filter("order_count = 1"))


def _add_up(metrics_df: DataFrame, *key: str) -> DataFrame:
    return metrics_df.groupBy(*key).agg(
        F.max("latest").alias("latest"),
        *(F.sum(name).alias(name) for name in ("order_count", "total_items")),
        *(exact_sum(name).alias(name) for name in ("total_sales", "total_profit")),
        F.min("first_order").alias("first_order"),
    )
