"""Watch the landing directory and append each new CSV file's records to a table exactly once."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from ordermill.schema import FILE_RECORDS
from ordermill.sources.csv_files import FILE_REPORT_SCHEMA, read_csv_files
from ordermill.sources.files import literal_path
from ordermill.sources.landing import (
    FILE_KEY,
    FILE_STATUS_SCHEMA,
    parse_file_uri,
    list_files,
    whole_file_path,
)
from ordermill.sources.scratch import temporary_dir
from ordermill.sources.table import StoredTable
from ordermill.streaming.runner import MicroBatch, start_stream


class FileIngest:
    """Maintains two tables under ``path``: ingested ``records`` and processed ``files``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.records = StoredTable(spark, f"{path}/records", FILE_RECORDS)
        self.files = StoredTable(
            spark, f"{path}/files", StructType.fromDDL(FILE_REPORT_SCHEMA)
        )

    def start(
        self, landing_dir: str, files_per_batch: int = 1_000, every: str | None = None
    ) -> StreamingQuery:
        """Ingest files as they land. Report and skip malformed files without failing the stream.

        The file source only discovers new files; their content is parsed by the same splitting
        reader as in the daily job. Files must land atomically, for example through a rename.
        Zero-byte files and files outside a drop directory count as malformed.
        """
        file_stream_df = (
            self.spark.readStream.format("binaryFile")
            .schema(FILE_STATUS_SCHEMA)
            .options(recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch)
            # By default the source ignores files whose modification time is over a week old.
            .option("maxFileAge", "36500d")
            .load(literal_path(landing_dir))
            .selectExpr("_metadata.file_path AS uri")
        )
        batch_handler = partial(self._take_in, landing_dir)
        return start_stream(
            file_stream_df, batch_handler, f"{self.path}/checkpoint", every
        )

    def _take_in(
        self, landing_dir: str, batch_df: DataFrame, batch: MicroBatch
    ) -> None:
        # Each part of a file is discovered separately, so the file may already be ingested.
        uri = F.col("uri")
        new_files_df = self._unseen(batch_df.withColumns(parse_file_uri(uri))).filter(
            "drop_date IS NOT NULL"
        )
        paths = {
            path for (path,) in new_files_df.select(whole_file_path(uri)).collect()
        }
        # An empty file triggers a micro-batch but produces no row, so only a listing finds it.
        unreadable_df = list_files(self.spark, [landing_dir]).filter(
            "drop_date IS NULL OR byte_count = 0"
        )
        rejected_df = self._unseen(unreadable_df).selectExpr(
            *FILE_KEY, "byte_count", "'malformed' AS status"
        )
        with temporary_dir(self.spark, "ingest") as work_dir:
            parsed = read_csv_files(self.spark, sorted(paths), work_dir)
            parsed.log_malformed()
            batch.upsert(self.records, parsed.records)
            batch.upsert(
                self.files,
                parsed.files.unionByName(rejected_df, allowMissingColumns=True),
            )

    def _unseen(self, files_df: DataFrame) -> DataFrame:
        processed_df = self.files.read().select(F.struct(*FILE_KEY).alias("seen"))
        return files_df.join(
            processed_df, F.struct(*FILE_KEY) == F.col("seen"), "left_anti"
        )

    def describe(self) -> DataFrame:
        """Count records, distinct row IDs, units and null postal codes per file that has records."""
        return (
            self.records.read()
            .groupBy(*FILE_KEY)
            .agg(
                F.count("*").alias("record_count"),
                F.count_distinct("row_id").alias("distinct_row_ids"),
                F.sum("quantity").alias("total_units"),
                F.count_if(F.isnull("postal_code")).alias("missing_postal_codes"),
            )
        )
