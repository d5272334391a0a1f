"""Read and write Parquet directories bucketed by key, so joins on that key need not shuffle them.

Spark reads bucketing metadata only from its catalog, so each directory gets an external table.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermill.session import max_partition_bytes, shuffle_partitions
from ordermill.sources import files
from ordermill.sources.literals import sql_string_literal

_BUCKET_BYTES = 2**30
_SCAN_TASK_BYTES = 2**27
# Rows take over ten times their Parquet size in memory, so a task that sorts more may spill.
_SORT_BYTES = 2**25
# Every upsert writes one file per bucket, so prefer larger buckets beyond this count.
_MAX_SMALL_BUCKETS = 128
# Maximum number of output files to accept in exchange for avoiding a shuffle.
_MAX_FILES = _MAX_SMALL_BUCKETS**2
# Spark's default limit on the bucket count.
_MAX_BUCKETS = 100_000
# Setting this option to false disables glob expansion in a table's location.
_GLOB_OPTION = "__globPaths__"


def bucket_count(spark: SparkSession, total_bytes: int) -> int:
    """Return a bucket count that gives each core a bucket and keeps the size per task bounded."""
    count_by_size = math.ceil(total_bytes / _BUCKET_BYTES)
    return min(max(count_by_size, spark.sparkContext.defaultParallelism), _MAX_BUCKETS)


def small_bucket_count(total_bytes: int) -> int:
    """Return a capped bucket count sized for in-memory sorts until the table doubles in size."""
    return min(math.ceil(2 * total_bytes / _SORT_BYTES), _MAX_SMALL_BUCKETS)


def in_memory_sort_conf(spark: SparkSession, scans: int = 1) -> dict[str, str]:
    """Return settings that split a job's file scans into partitions that sort in memory."""
    min_partitions = math.ceil(spark.sparkContext.defaultParallelism / scans)
    return {
        "spark.sql.files.maxPartitionBytes": str(
            min(max_partition_bytes(spark), _SORT_BYTES)
        ),
        "spark.sql.files.minPartitionNum": str(min_partitions),
        "spark.sql.files.openCostInBytes": "128k",
    }


def shuffle_aligned_bucket_count(spark: SparkSession) -> int:
    """Return a bucket count matching the shuffle partition count, so the two are aligned."""
    return min(shuffle_partitions(spark), _MAX_BUCKETS)


def bucket_count_for_scan(scan: DataFrame) -> int:
    """Return the :func:`bucket_count` for a scan, estimating its size from its partition count."""
    return bucket_count(
        scan.sparkSession, scan.rdd.getNumPartitions() * _SCAN_TASK_BYTES
    )


def write_bucketed(
    rows: DataFrame,
    folder: str,
    key: Sequence[str],
    buckets: int,
    sort_by: Sequence[str],
    partition_by: str | None = None,
) -> None:
    """Write one sorted file per bucket to a new directory, or to each of its partitions."""
    write_in_place(
        rows.repartition(buckets, *key), folder, key, buckets, sort_by, partition_by
    )


def copy_bucketed(
    stored: DataFrame,
    folder: str,
    key: Sequence[str],
    buckets: int,
    sort_by: Sequence[str],
    partition_by: str | None = None,
) -> None:
    """Copy stored rows into buckets without a shuffle, unless that would create too many files.

    Shuffled data is about five times the size of the same rows in Parquet.
    """
    file_count = stored.rdd.getNumPartitions() * buckets
    write_fn = write_in_place if file_count <= _MAX_FILES else write_bucketed
    write_fn(stored, folder, key, buckets, sort_by, partition_by)


def write_in_place(
    rows: DataFrame,
    folder: str,
    key: Sequence[str],
    buckets: int,
    sort_by: Sequence[str],
    partition_by: str | None = None,
) -> None:
    """Write buckets without a shuffle: each task writes one file per bucket present in its data."""
    location = files.qualify_path(rows.sparkSession, folder)
    (
        rows.write.option(_GLOB_OPTION, False)
        .bucketBy(buckets, *key)
        .sortBy(*sort_by)
        .saveAsTable(
            _catalog_name(location), "parquet", partitionBy=partition_by, path=location
        )
    )


def read_bucketed(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    key: Sequence[str],
    buckets: int,
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Read a bucketed directory written by this or another Spark application."""
    return spark.table(
        register_external_table(spark, folder, schema, key, buckets, sort_by)
    )


def register_external_table(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    key: Sequence[str],
    buckets: int | None,
    sort_by: Sequence[str] = (),
) -> str:
    """Create an external table for a Parquet directory if none exists, and return its name."""
    location = files.qualify_path(spark, folder)
    sort_spec = f"SORTED BY ({', '.join(sort_by)})" if sort_by else ""
    bucket_spec = (
        f"CLUSTERED BY ({', '.join(key)}) {sort_spec} INTO {buckets} BUCKETS"
        if buckets
        else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_catalog_name(location)} ({schema.toDDL()}) "
        f"USING parquet OPTIONS ({_GLOB_OPTION} false) {bucket_spec} LOCATION {sql_string_literal(location)}"
    )
    return _catalog_name(location)


def _catalog_name(location: str) -> str:
    return f"default.ordermill_segment_{hashlib.sha256(location.encode()).hexdigest()[:32]}"
