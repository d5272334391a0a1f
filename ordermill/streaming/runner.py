"""Helpers for starting streaming queries with exactly-once writes to stored tables."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ordermill.session import session_settings
from ordermill.sources import files
from ordermill.sources.datasets import Dataset
from ordermill.sources.scratch import new_scratch_dir, store
from ordermill.sources.table import StoredTable, Version

_REPLAY_FILE_ROWS = 50_000
_STREAM_MARKER_PREFIX = "stream:"


@dataclass(frozen=True)
class MicroBatch:
    """Identifies a micro-batch so that writes are idempotent when Spark retries it.

    A table commits each stream's latest batch ID atomically with its rows, so it can detect a
    retry. A stream that writes to several tables must write last to those that it also reads.
    """

    stream_id: str
    number: int

    def is_in(self, table: StoredTable) -> bool:
        """True if this micro-batch is already committed to the table."""
        last_batch_id = table.mark(self._mark)
        return last_batch_id is not None and last_batch_id >= self.number

    def upsert(self, table: StoredTable, df: DataFrame) -> None:
        """Upsert rows atomically, unless this micro-batch is already committed to the table."""
        if not self.is_in(table):
            table.upsert(df, {self._mark: self.number})
            table.compact_if_due()

    def replace(self, table: StoredTable, df: DataFrame) -> None:
        """Overwrite a small table, unless this micro-batch is already committed to it."""
        if not self.is_in(table):
            table.replace(df, {self._mark: self.number})

    @property
    def _mark(self) -> str:
        return _STREAM_MARKER_PREFIX + self.stream_id


def has_streaming_writes(version: Version) -> bool:
    """True if a stream has written to the table at or before this version."""
    return any(name.startswith(_STREAM_MARKER_PREFIX) for name in version.marks)


def start_stream(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, MicroBatch], None],
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to ``batch_handler``.

    ``every`` is the trigger interval, such as ``"5 minutes"``. By default the query processes all
    available data and stops. Restarting it with the same ``checkpoint_dir`` resumes it.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        metadata = json.loads(
            files.read_text(stream_df.sparkSession, f"{checkpoint_dir}/metadata")
        )
        batch_handler(batch_df, MicroBatch(metadata["id"], batch_id))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )


def start_aggregate_upsert(
    aggregated_df: DataFrame, table: StoredTable, every: str | None = None
) -> StreamingQuery:
    """Upsert the groups of a streaming aggregation into a table as they change.

    Each state partition adds overhead to every micro-batch, so the query uses one per core
    (``spark.default.parallelism``), fixed when it first starts.
    """

    def upsert_batch(updates_df: DataFrame, batch: MicroBatch) -> None:
        if batch.is_in(table):
            # Already committed, but Spark only updates its state store if the rows are computed.
            updates_df.write.format("noop").mode("append").save()
        else:
            batch.upsert(table, updates_df)

    spark = aggregated_df.sparkSession
    settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with session_settings(spark, settings):
        return start_stream(
            aggregated_df, upsert_batch, f"{table.path}/checkpoint", every
        )


def replay(
    spark: SparkSession,
    dataset: Dataset,
    data_dir: str,
    columns: Sequence[str] = ("*",),
    num_batches: int = 3,
) -> DataFrame:
    """Read a stored dataset as a stream of about ``num_batches`` micro-batches, e.g. to backfill.

    Micro-batches read whole files, so a dataset with too few is first copied into smaller files.
    """
    path = dataset.path(data_dir)
    source_df = dataset.read(spark, data_dir).select(*columns)
    if files.file_count(source_df) < num_batches:
        path = f"{new_scratch_dir(spark, 'replay')}/rows"
        rows_per_batch = max(1, math.ceil(source_df.count() / num_batches))
        rows_per_file = math.ceil(
            rows_per_batch / math.ceil(rows_per_batch / _REPLAY_FILE_ROWS)
        )
        source_df = store(source_df, path, {"maxRecordsPerFile": str(rows_per_file)})
    files_per_batch = max(1, math.ceil(files.file_count(source_df) / num_batches))
    reader = spark.readStream.schema(source_df.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(files.literal_path(path))
