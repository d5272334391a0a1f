"""Lookup indexes: copies of order lines laid out for data skipping on five columns.

Spark has no native indexes, so lookups rely on the physical layout:

* ``order_date``: lines are partitioned by month and sorted by date within a region and category;
* ``region`` and ``category``: lines are sorted by them, so Parquet statistics prune row groups;
* ``customer_id`` and ``order_id``: a sorted ID index maps each ID to its month partitions, and
  Bloom filters prune row groups within those.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from ordermill.functions.measures import order_month
from ordermill.schema import ORDERS
from ordermill.sources import files
from ordermill.sources.table import Segment, StoredTable, Version

LOOKUP_COLUMNS = ("order_date", "region", "category", "customer_id", "order_id")
_ID_COLUMNS = ["customer_id", "order_id"]
_LINES_SCHEMA = StructType([*ORDERS, StructField("month", DateType())])


class LookupIndex:
    """A lookup-optimized copy of order lines, stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        path = files.literal_path(path)
        self._lines = spark.read.schema(_LINES_SCHEMA).parquet(f"{path}/lines")
        self._directory = spark.read.schema(
            "field string, id string, month date"
        ).parquet(f"{path}/directory")

    @classmethod
    def build(cls, orders_df: DataFrame, path: str) -> LookupIndex:
        """Write the index to a new path. Range partitioning splits large months across tasks."""
        lines_df = orders_df.withColumn("month", order_month())
        sort_cols = ["month", "region", "category", "order_date", "row_id"]
        bloom_options = {
            f"parquet.bloom.filter.enabled#{name}": "true" for name in _ID_COLUMNS
        }
        (
            lines_df.repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
            .write.options(**bloom_options)
            .option("parquet.bloom.filter.adaptive.enabled", "true")
            .partitionBy("month")
            .parquet(f"{path}/lines")
        )
        id_index_df = lines_df.unpivot("month", _ID_COLUMNS, "field", "id").distinct()
        id_index_df.orderBy("field", "id").write.parquet(f"{path}/directory")
        return cls(orders_df.sparkSession, path)

    def find(self, column: str, value: Any) -> DataFrame:
        """Return all order lines where ``column`` equals ``value``."""
        lines_df = self._lines
        if column == "order_date":
            lines_df = lines_df.filter(F.col("month") == value.replace(day=1))
        elif column in _ID_COLUMNS:
            entries_df = self._directory.filter(
                (F.col("field") == column) & (F.col("id") == value)
            )
            lines_df = lines_df.filter(
                F.col("month").isin([entry.month for entry in entries_df.collect()])
            )
        return lines_df.filter(F.col(column) == value).drop("month")


class TableLookups:
    """Lookups on a stored order table, backed by one :class:`LookupIndex` per segment.

    Segments are immutable, so a load only indexes its own segment. Lookups query the indexes of the
    current version, so they stay consistent with every load, compaction and rollback.
    """

    def __init__(self, table: StoredTable) -> None:
        self._table = table
        self._spark = table.spark
        self._folder = f"{table.path}/lookups"

    def set_up(self) -> None:
        """Index the table's current segments and enable indexing for subsequent writes."""
        files.make_folder(self._spark, self._folder)
        self.cover(self._table.current())

    def cover(self, version: Version) -> None:
        """Build any missing segment indexes for a version, if lookups are enabled."""
        if not files.exists(self._spark, self._folder):
            return
        for segment in version.segments:
            if not self.copy_of(segment):
                index_dir = files.new_folder_path(self._folder)
                LookupIndex.build(self._table.read_segments([segment]), index_dir)
                files.publish_text(
                    self._spark, self._pointer(segment), index_dir.rpartition("/")[2]
                )

    def find(self, column: str, value: Any) -> DataFrame:
        """Return current lines where ``column``, one of ``LOOKUP_COLUMNS``, equals ``value``."""
        segments = self._table.current().segments
        index_dirs = [self.copy_of(segment) for segment in segments]
        if column not in LOOKUP_COLUMNS or None in index_dirs:
            raise ValueError(
                f"{self._table.path} is not set up for lookups by {column}."
            )
        if not segments:
            return self._table.read_segments(segments)
        match_dfs = (
            LookupIndex(self._spark, index_dir)
            .find(column, value)
            .withColumn("found_in", F.lit(step))
            for step, index_dir in enumerate(index_dirs)
        )
        result_df = reduce(DataFrame.union, match_dfs)
        if len(segments) > 1:
            changed_keys_df = self._table.stack(segments[1:]).selectExpr(
                "row_id AS changed_id", "step"
            )
            result_df = result_df.join(
                changed_keys_df,
                F.expr("changed_id = row_id AND step > found_in"),
                "anti",
            )
        return result_df.drop("found_in")

    def copy_of(self, segment: Segment) -> str | None:
        """Return the directory of a segment's completed index, or None if it has none."""
        if not files.exists(self._spark, self._pointer(segment)):
            return None
        return f"{self._folder}/{files.read_text(self._spark, self._pointer(segment))}"

    def _pointer(self, segment: Segment) -> str:
        return f"{self._folder}/{hashlib.sha256(segment.path.encode()).hexdigest()}.txt"
