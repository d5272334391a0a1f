"""The four Parquet datasets in a data directory, each read with an explicit schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermill import schema
from ordermill.sources.files import literal_path
from ordermill.sources.landing import write_landing_files
from ordermill.sources.scratch import new_scratch_dir


@dataclass(frozen=True)
class Dataset:
    """A file or directory named ``<name>.parquet`` in a data directory."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        """Return the dataset's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the dataset with its declared schema."""
        return spark.read.schema(self.schema).parquet(literal_path(self.path(data_dir)))


RAW_ORDERS = Dataset("raw_orders", schema.ORDERS)
LANDING_LINES = Dataset("landing_lines", schema.LANDED_LINES)
LANDING_ROWS = Dataset("landing_rows", schema.LANDED_RECORDS)
STAGED_ORDERS = Dataset("staged_orders", schema.STAGED_ORDERS)


def land_files(spark: SparkSession, data_dir: str) -> str:
    """Write ``landing_lines`` as files in a new landing directory, and return its path."""
    landing_dir = new_scratch_dir(spark, "landing")
    write_landing_files(LANDING_LINES.read(spark, data_dir), landing_dir)
    return landing_dir
