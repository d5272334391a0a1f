"""The landing directory: one subdirectory per drop, holding the CSV files that arrived that day.

A landed file is either a plain file or a directory of numbered parts that concatenate to it::

    <landing>/drop_date=2025-07-02/sales.csv
    <landing>/drop_date=2025-07-02/file_name=sales.csv/part=0/<any name>

Producers upload plain files. :func:`write_landing_files` writes parts, so that a very large file
can be written in parallel; a typical file has a single part. A file name that exceeds the directory
name limit continues in subdirectories ``more1=...``, ``more2=...`` and so on.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable
from contextlib import suppress

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from ordermill.sources import files

# The columns that uniquely identify a landed file.
FILE_KEY = ["drop_date", "file_name"]
LINES_PER_PART = 250_000
FILE_STATUS_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# File systems limit directory names to 255 bytes.
_NAME_CHUNK_LENGTH = 240
_LANDED_PATH_PATTERN = r"^.*/drop_date=([^/]+)/(?:file_name=([^/]+(?:/more\d+=[^/]+)*)/part=(-?\d+)/[^/]+|(.+))$"
_PART_SUFFIX_PATTERN = r"(/(?:file_name|more\d+)=[^/]+)/part=-?\d+/[^/]+$"
# File names that Spark's readers ignore as in-progress uploads or metadata.
_HIDDEN_FILES_GLOB = "{[_.]*,*._COPYING_}"
# The directory name that Spark uses for an empty partition value.
_EMPTY_NAME = "__HIVE_DEFAULT_PARTITION__"


def write_landing_files(
    lines_df: DataFrame, landing_dir: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write rows of ``drop_date, file_name, line_no, line`` as files in the landing directory.

    Raises ``FileExistsError`` if a drop has already landed, as appending would duplicate its lines.
    """
    if landed_dates := list(list_landed_drops(lines_df.sparkSession, landing_dir)):
        if conflict := lines_df.filter(F.col("drop_date").isin(landed_dates)).first():
            raise FileExistsError(
                f"The drop of {conflict.drop_date} is in {landing_dir} already."
            )
    part_writer(lines_df, lines_per_part).mode("append").save(landing_dir)


def part_writer(
    lines_df: DataFrame, lines_per_part: int = LINES_PER_PART
) -> DataFrameWriter:
    """Return a text writer that partitions lines by drop date, file name and part number."""
    escaped_name = _escape_name(F.col("file_name"))
    (max_length,) = (
        lines_df.select("file_name")
        .distinct()
        .agg(F.max(F.length(escaped_name)))
        .first()
    )
    name_cols = [
        "file_name",
        *(
            f"more{n}"
            for n in range(1, math.ceil((max_length or 0) / _NAME_CHUNK_LENGTH))
        ),
    ]
    name_chunks = {
        column: F.substring(
            escaped_name, 1 + n * _NAME_CHUNK_LENGTH, _NAME_CHUNK_LENGTH
        )
        for n, column in enumerate(name_cols)
    }
    partition_cols = ["drop_date", *name_cols, "part"]
    return (
        lines_df.withColumns(
            {**name_chunks, "part": F.expr(f"line_no div {lines_per_part}")}
        )
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(*partition_cols, "line")
        .write.partitionBy(*partition_cols)
        .format("text")
        .option("lineSep", "\n")
    )


def list_landed_drops(spark: SparkSession, landing_dir: str) -> dict[dt.date, str]:
    """Map each drop date to its directory, oldest first."""
    if not files.exists(spark, landing_dir):
        raise FileNotFoundError(f"There is no landing folder {landing_dir}.")
    drop_dirs = {}
    for name in files.matching_names(spark, landing_dir, "drop_date=????-??-??"):
        # Skip directories with an invalid date; find_skipped_uploads reports them as "stray".
        with suppress(ValueError):
            drop_dirs[dt.date.fromisoformat(name.removeprefix("drop_date="))] = (
                f"{landing_dir}/{name}"
            )
    return drop_dirs


def find_skipped_uploads(spark: SparkSession, landing_dir: str) -> dict[str, str]:
    """Map each relative landing path that loads ignore to the reason: ``stray`` or ``hidden``."""
    drop_names = {
        drop_dir.rpartition("/")[2]
        for drop_dir in list_landed_drops(spark, landing_dir).values()
    }
    skipped = dict.fromkeys(
        set(files.matching_names(spark, landing_dir, "*")) - drop_names, "stray"
    )
    dir_glob = "drop_date=*"
    while files.count_matches(spark, landing_dir, f"{dir_glob}/*"):
        hidden_paths = files.matching_paths(
            spark, landing_dir, f"{dir_glob}/{_HIDDEN_FILES_GLOB}"
        )
        skipped, dir_glob = (
            skipped | dict.fromkeys(hidden_paths, "hidden"),
            f"{dir_glob}/*",
        )
    return {
        path: reason
        for path, reason in skipped.items()
        if path.rpartition("/")[2] != "_SUCCESS"
    }


def list_files(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """List the landed files at or under ``paths``, with their ``byte_count`` and ``fingerprint``.

    The fingerprint changes with the size or modification time of any part. No content is read.
    """
    reader = spark.read.format("binaryFile").schema(FILE_STATUS_SCHEMA)
    scan_df = reader.load(
        list(map(files.literal_path, paths)), recursiveFileLookup=True
    )
    status_df = scan_df.selectExpr(
        "_metadata.file_path AS uri", "length", "modificationTime"
    )
    return (
        status_df.unionByName(files.list_scan_files(scan_df), allowMissingColumns=True)
        .withColumns(parse_file_uri(F.col("uri")))
        .groupBy(*FILE_KEY)
        .agg(
            F.zeroifnull(F.sum("length")).alias("byte_count"),
            F.expr(
                "bit_xor(xxhash64(file_name, part, length, modificationTime)) AS fingerprint"
            ),
        )
    )


def compute_drop_fingerprints(
    spark: SparkSession, drop_dirs: dict[dt.date, str]
) -> dict[dt.date, int]:
    """Return a fingerprint per drop that changes when a file is added, replaced or removed."""
    fingerprints_df = (
        list_files(spark, drop_dirs.values())
        .groupBy("drop_date")
        .agg(F.bit_xor("fingerprint"))
    )
    fingerprints = dict(fingerprints_df.collect())
    return {drop_date: fingerprints.get(drop_date, 0) for drop_date in drop_dirs}


def parse_file_uri(uri: Column) -> dict[str, Column]:
    """Parse ``drop_date``, ``file_name`` and ``part`` from the URI of a landed file.

    A file outside any drop gets a null date and its full path as its name.
    """
    date_str, chunked_name, part, plain_name = (
        F.regexp_extract(uri, _LANDED_PATH_PATTERN, group) for group in (1, 2, 3, 4)
    )
    escaped_name = F.regexp_replace(chunked_name, rf"/more\d+=|{_EMPTY_NAME}", "")
    return {
        "drop_date": date_str.try_cast("date"),
        "file_name": F.when(date_str.try_cast("date").isNull(), _unescape(uri))
        .when(chunked_name == "", _unescape(plain_name))
        .otherwise(F.url_decode(F.translate(escaped_name, "~", "%"))),
        "part": F.when(part == "", 0).otherwise(part.cast("bigint")),
    }


def whole_file_path(uri: Column) -> Column:
    """Return the root path of a landed file, given the URI of any of its parts."""
    return _unescape(F.regexp_replace(uri, _PART_SUFFIX_PATTERN, "$1"))


def _escape_name(name: Column) -> Column:
    """Escape path separators, globs, ``._COPYING_`` and the default partition name in a file name.

    Uses URL encoding with ``~`` instead of ``%``, which partition paths and URIs would re-escape.
    """
    encoded = F.replace(F.url_encode(name), F.lit("*"), F.lit("%2A"))
    return F.translate(F.regexp_replace(encoded, "(?<=[A-Z])_", "%5F"), "%", "~")


def _unescape(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
