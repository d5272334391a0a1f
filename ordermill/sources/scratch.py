"""Scratch space in the shared folder that ``spark.checkpoint.dir`` names.

Intermediate results are written there rather than kept on executors, so that they outlive the loss
of any of them.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ordermill.sources import files


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(_delete_on_exit(spark, tempfile.mkdtemp(prefix="ordermill-")))
    return sc.getCheckpointDir()


def _delete_on_exit(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    return _delete_on_exit(
        spark, files.new_folder_path(_get_checkpoint_dir(spark), f"ordermill-{label}-")
    )


@contextmanager
def temporary_dir(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a scratch directory, then delete it so that long-running jobs do not leak storage."""
    scratch_dir = new_scratch_dir(spark, label)
    try:
        yield scratch_dir
    finally:
        files.discard(spark, scratch_dir)


def store(
    df: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. The path must not already exist."""
    # Dictionary encoding costs more than it saves for data that is read only once or twice.
    df.write.option("parquet.enable.dictionary", False).options(
        **(options or {})
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(files.literal_path(path))


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame in scratch space so that it is computed only once.

    This truncates lineage and gives Spark accurate size statistics, so that it broadcasts the
    result only if it is below the broadcast threshold and shuffles otherwise.
    """
    return store(df, f"{new_scratch_dir(df.sparkSession, label)}/rows")
