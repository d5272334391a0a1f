"""Strict reader for landed CSV files: map fields by header name and reject malformed files in full.

Spark's CSV source is unsuitable for this feed. It maps columns by position, while column order here
varies by file, and it can drop a bad record or fail the job but cannot reject a single file.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegralType

from ordermill.functions.parsing import parse_integer, parse_number
from ordermill.functions.text import is_missing, null_if_missing
from ordermill.schema import FIELD_NAMES, FIELDS, HEADER_LINE
from ordermill.sources import csv_records
from ordermill.sources.csv_records import LINES_PER_BLOCK, with_fields
from ordermill.sources.files import list_scan_files, literal_path
from ordermill.sources.landing import FILE_KEY, parse_file_uri
from ordermill.sources.scratch import store

logger = logging.getLogger(__name__)

FILE_REPORT_SCHEMA = """
    drop_date date, file_name string, byte_count bigint, raw_line_count bigint, status string,
    record_count bigint, bad_lines bigint, first_bad_line bigint
"""
# Maximum number of file names to log; the stored report lists every file.
MAX_LOGGED_FILES = 100


@dataclass(frozen=True)
class ParsedFiles:
    """Landed files after header and quoting validation, but before field validation.

    ``files`` has one row per file: its ``byte_count``, ``raw_line_count`` (physical lines excluding
    the header) and ``record_count``, which is null if validation failed. ``bad_lines`` counts lines
    with invalid UTF-8, and ``first_bad_line`` is the line number of the first. ``records``
    re-parses the valid files on every action. A single ``faulty`` record makes its whole file
    malformed.
    """

    files: DataFrame
    records: DataFrame


@dataclass(frozen=True)
class LandedFiles:
    """Landed files after full validation.

    ``files`` also has each file's ``status``: ok, empty or malformed. ``records`` has the typed
    fields of every record in the files that are not malformed, numbered by ``record_pos``.
    """

    files: DataFrame
    records: DataFrame

    def malformed(self) -> DataFrame:
        """Return the drop date and name of each malformed file."""
        return self.files.filter("status = 'malformed'").select(*FILE_KEY)

    def numbered_records(self) -> DataFrame:
        """Return the records with a sequential ``record_no`` per drop, in file name order."""
        drop_window = Window.partitionBy("drop_date").orderBy("file_name")
        record_offset = F.sum("record_count").over(drop_window) - F.col("record_count")
        file_offsets = self.files.select(*FILE_KEY, record_offset.alias("before"))
        joined = self.records.join(file_offsets, FILE_KEY)
        return joined.selectExpr(
            "before + record_pos AS record_no", "drop_date", *FIELD_NAMES
        )

    def log_malformed(self) -> None:
        """Log a warning for each malformed file, up to ``MAX_LOGGED_FILES``."""
        files_to_log = self.malformed().orderBy(*FILE_KEY).take(MAX_LOGGED_FILES)
        for drop_date, file_name in files_to_log:
            logger.warning("Malformed file in drop %s: %s", drop_date, file_name)
        if len(files_to_log) == MAX_LOGGED_FILES:
            logger.warning("%d files are malformed in all", self.malformed().count())

    def encoding_report(self) -> DataFrame:
        """Report each file as ``not_utf8``, ``malformed`` or ``ok``, with any encoding errors."""
        status = "if(bad_lines > 0, 'not_utf8', if(status = 'empty', 'ok', status)) AS status"
        return self.files.selectExpr(
            *FILE_KEY, status, "bad_lines", "first_bad_line", "record_count"
        )


def parse_csv_files(
    spark: SparkSession,
    paths: Sequence[str],
    work_dir: str,
    lines_per_block: int = LINES_PER_BLOCK,
) -> ParsedFiles:
    """Parse the headers and records of the landed files at or below ``paths``."""
    # The text source strips a leading byte order mark automatically.
    text = spark.read.text(
        list(map(literal_path, paths)), lineSep="\n", recursiveFileLookup=True
    )
    blocks = csv_records.store_blocks(text, f"{work_dir}/blocks", lines_per_block)
    offsets = store(csv_records.compute_block_offsets(blocks), f"{work_dir}/chain")
    # Join headers to blocks rather than records, where a very large file would be a hot key.
    headers = _bind_headers(csv_records.extract_headers(blocks, offsets))
    offsets = store(offsets.join(headers, FILE_KEY, "left"), f"{work_dir}/headers")

    valid_offsets = offsets.filter("positions IS NOT NULL")
    records = csv_records.extract_records(
        blocks, valid_offsets, carry=["positions", "width"]
    )
    files = _compute_file_stats(list_scan_files(text), offsets)
    return ParsedFiles(files, _cast_fields(records.filter("record_pos > 0")))


def read_csv_files(
    spark: SparkSession,
    paths: Sequence[str],
    work_dir: str,
    fields: Sequence[str] = FIELD_NAMES,
    lines_per_block: int = LINES_PER_BLOCK,
) -> LandedFiles:
    """Parse the landed files at or below ``paths`` once, materializing the result in ``work_dir``.

    A file is malformed if it is outside any drop or not UTF-8, its header lacks or repeats one of
    the 21 names, its quoting is invalid, a record's field count differs from the header's, or a
    key, quantity or amount is not numeric. These checks apply regardless of the selected ``fields``.
    """
    parsed = parse_csv_files(spark, paths, work_dir, lines_per_block)
    projected = parsed.records.select(*FILE_KEY, "record_pos", *fields, "faulty")
    records = store(projected, f"{work_dir}/records")
    files = store(_assign_file_status(parsed.files, records), f"{work_dir}/files")
    malformed = files.filter("status = 'malformed'").select(*FILE_KEY)
    return LandedFiles(
        files, records.join(malformed, FILE_KEY, "left_anti").drop("faulty")
    )


def _bind_headers(headers: DataFrame) -> DataFrame:
    """Return each valid header's column count (``width``) and the 21 fields' ``positions``."""
    names = F.col("fields")
    expected = F.split(F.lit(HEADER_LINE), ",")
    is_valid = F.forall(
        expected, lambda name: F.size(F.filter(names, lambda x: x == name)) == 1
    )
    positions = F.transform(
        expected, lambda name: F.array_position(names, name).cast("int") - 1
    )
    return (
        with_fields(headers)
        .filter(is_valid)
        .select(*FILE_KEY, F.size(names).alias("width"), positions.alias("positions"))
    )


@cache
def _typed_field_columns() -> list[Column]:
    """Build expressions that parse each field from its string column, plus the ``faulty`` flag."""
    columns, is_invalid = [], F.col("misshapen")
    for field in FIELDS:
        raw_value = F.col(field.name)
        if isinstance(field.landed_type, IntegralType):
            value = parse_integer(raw_value, field.landed_type)
            is_invalid |= value.isNull()
        elif isinstance(field.landed_type, DoubleType):
            value = parse_number(raw_value)
            is_invalid |= value.isNull() & ~is_missing(raw_value)
        else:
            value = null_if_missing(raw_value)
        columns.append(value.alias(field.name))
    return [*columns, is_invalid.alias("faulty")]


def _cast_fields(records: DataFrame) -> DataFrame:
    """Cast each record's 21 fields and flag records that invalidate their file as ``faulty``."""
    field_exprs = (
        f"get(in_order, {pos}) AS {name}" for pos, name in enumerate(FIELD_NAMES)
    )
    is_schema_order = F.expr(f"positions = sequence(0, {len(FIELDS) - 1})")
    reordered = F.transform("positions", lambda pos: F.get("fields", pos))
    return (
        with_fields(records)
        .withColumn(
            "in_order", F.when(is_schema_order, F.col("fields")).otherwise(reordered)
        )
        .selectExpr(
            *FILE_KEY, "record_pos", "size(fields) != width AS misshapen", *field_exprs
        )
        .select(*FILE_KEY, "record_pos", *_typed_field_columns())
    )


def _compute_file_stats(file_listing: DataFrame, offsets: DataFrame) -> DataFrame:
    """Compute statistics per listed file. A zero-byte file has no blocks and thus no header."""
    has_header = F.count("positions") > 0
    return (
        file_listing.withColumns(parse_file_uri(F.col("uri")))
        .unionByName(offsets, allowMissingColumns=True)
        .groupBy(*FILE_KEY)
        .agg(
            F.zeroifnull(F.sum("byte_count")).alias("byte_count"),
            F.zeroifnull(F.sum("line_count") - 1).alias("raw_line_count"),
            F.when(has_header, F.sum("records_begun") - 1).alias("record_count"),
            F.zeroifnull(F.sum("bad_lines")).alias("bad_lines"),
            F.min("first_bad_line").alias("first_bad_line"),
        )
    )


def _assign_file_status(files: DataFrame, records: DataFrame) -> DataFrame:
    invalid_files = records.filter("faulty").select(*FILE_KEY, "faulty").distinct()
    record_count = F.when(F.isnull("faulty"), F.col("record_count"))
    status = (
        F.when(record_count > 0, "ok")
        .when(record_count == 0, "empty")
        .otherwise("malformed")
    )
    return files.join(invalid_files, FILE_KEY, "left").select(
        *FILE_KEY,
        "byte_count",
        "raw_line_count",
        status.alias("status"),
        record_count.alias("record_count"),
        "bad_lines",
        "first_bad_line",
    )
