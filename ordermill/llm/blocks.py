"""Bucketed document blocks that let operators shuffle small messages instead of the documents.

A multi-pass operator packs its documents into blocks, stores them bucketed by block ID, and joins
its per-block results (messages) back to them. Only the message side of the join is shuffled.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.batches import release_memory
from ordermill.sources import buckets
from ordermill.sources.scratch import new_scratch_dir


def generate_block_ids() -> Iterator[int]:
    """Generate block IDs for the current task that are unique within its stage."""
    return itertools.count(TaskContext.get().partitionId() << 32)


def store_blocks(blocks: DataFrame, label: str) -> DataFrame:
    """Write rows to scratch space, bucketed by ``block`` without a shuffle, and read them back."""
    spark = blocks.sparkSession
    path = f"{new_scratch_dir(spark, label)}/blocks"
    num_buckets = buckets.shuffle_aligned_bucket_count(spark)
    buckets.write_in_place(blocks, path, ["block"], num_buckets, ["block"])
    return buckets.read_bucketed(spark, path, blocks.schema, ["block"], num_buckets)


def join_messages(
    blocks: DataFrame, messages: DataFrame, *array_cols: str
) -> DataFrame:
    """Left-join each ``block`` to its concatenated message arrays, keeping the arrays aligned."""
    grouped = messages.groupBy("block").agg(
        F.collect_list(F.struct(*array_cols)).alias("mail")
    )
    flattened = grouped.select(
        "block", *(F.flatten(f"mail.{name}").alias(name) for name in array_cols)
    )
    # Spark underestimates the size of compressed arrays, so neither side may be broadcast.
    return blocks.join(flattened.hint("merge"), "block", "left")


def unpack_blocks(batches: Iterable[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    """Yield each block's ID and the given columns, decoded as record batches or integer arrays."""

    def decode_value(value: pa.Scalar) -> pa.RecordBatch | np.ndarray:
        if not pa.types.is_nested(value.type):
            return unpack_batch(value)
        return np.array(value.values if value.is_valid else [], np.int64)

    for batch in batches:
        for block_id, *values in zip(*batch.select(["block", *columns]).columns):
            yield block_id.as_py(), *map(decode_value, values)
            release_memory()


def pack_batch(batch: pa.RecordBatch) -> bytes:
    """Serialize a record batch as a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack_batch(value: pa.Scalar) -> pa.RecordBatch:
    """Deserialize a record batch written by :func:`pack_batch`."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(value.as_buffer(), options=options).read_next_batch()
