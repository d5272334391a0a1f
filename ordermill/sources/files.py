"""Metadata operations on any file system that Spark can reach: local, HDFS or an object store."""

from __future__ import annotations

import re
import uuid
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

# Directories allocated by this process. discard() only deletes paths at or under these.
_owned_folders: set[str] = set()


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path, using the session's credentials."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def literal_path(path: str) -> str:
    """Escape glob characters, which Spark's readers would otherwise expand."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return True if a file or directory exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def new_folder_path(parent_dir: str, prefix: str = "") -> str:
    """Return a unique path under ``parent_dir``, registered as deletable by :func:`discard`."""
    folder = f"{parent_dir}/{prefix}{uuid.uuid4().hex}"
    _owned_folders.add(folder)
    return folder


def discard(spark: SparkSession, path: str) -> bool:
    """Delete a path at or under a directory this process owns. Return False for any other path."""
    components = path.split("/")
    if _owned_folders.isdisjoint(
        "/".join(components[: n + 1]) for n in range(len(components))
    ):
        return False
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.cancelDeleteOnExit(hadoop_path)
    fs.delete(hadoop_path, True)
    _owned_folders.discard(path)
    return True


def list_scan_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of every input file, including empty ones, from Spark's file index."""
    spark = df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    uris_df = DataFrame(spark._jsparkSession.createDataset(uris, encoder).toDF(), spark)
    # Match the scan's file metadata, which uses a single slash for URIs without a host.
    return uris_df.selectExpr("replace(value, ':///', ':/') AS uri")


def file_count(df: DataFrame) -> int:
    """Count a DataFrame's input files without fetching their names from the JVM."""
    return len(df._jdf.inputFiles())


def matching_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to ``folder``."""
    root = f"{qualify_path(spark, folder)}/"
    statuses = _glob_status(spark, folder, pattern)
    return sorted(status.getPath().toString().removeprefix(root) for status in statuses)


def matching_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names of the directory entries that match a glob pattern."""
    return sorted(
        status.getPath().getName() for status in _glob_status(spark, folder, pattern)
    )


def count_matches(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the entries that match a glob pattern, or return 0 if ``folder`` does not exist."""
    return len(_glob_status(spark, folder, pattern))


def _glob_status(spark: SparkSession, folder: str, pattern: str) -> Any:
    fs, hadoop_path = resolve_hadoop_path(spark, f"{literal_path(folder)}/{pattern}")
    return fs.globStatus(hadoop_path) or []


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file without overwriting an existing one.

    If two jobs write concurrently, one gets a ``FileExistsError``. On local file systems, a hard
    link guarantees this. Other file systems must provide an atomic rename that fails if the
    destination exists, as HDFS does.
    """
    fs, target_path = resolve_hadoop_path(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    write_bytes(spark, temp_path.toString(), text.encode())
    if fs.getUri().getScheme() != "file":
        if not fs.rename(temp_path, target_path):
            raise FileExistsError(path)
        return
    try:
        link_path, source_path = (
            fs.pathToFile(p).toPath() for p in (target_path, temp_path)
        )
        getattr(spark._jvm, "java.nio.file.Files").createLink(link_path, source_path)
    except Py4JJavaError as error:
        if fs.exists(target_path):
            raise FileExistsError(path) from error
        raise
    finally:
        fs.delete(temp_path, False)
