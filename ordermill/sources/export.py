"""Export order lines as CSV files in the feed format, for downstream systems or re-ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ordermill.schema import FIELD_NAMES, FIELDS
from ordermill.sources.files import literal_path

# By default Spark would escape quotes with backslashes and trim fields as it writes them.
_FEED_FORMAT = {
    "header": "true",
    "escape": '"',
    "dateFormat": "M/d/yyyy",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def export_csv(orders: DataFrame, export_dir: str) -> None:
    """Write the 21 fields to a new directory, as one CSV file with a header per partition."""
    renamed = orders.select(
        *(F.col(field.name).alias(field.header) for field in FIELDS)
    )
    renamed.write.options(**_FEED_FORMAT).csv(export_dir)


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read exported lines with warehouse types and no cleaning, failing on malformed records."""
    schema = StructType([StructField(field.header, field.dtype) for field in FIELDS])
    reader = spark.read.schema(schema).options(
        **_FEED_FORMAT, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(literal_path(export_dir)).toDF(*FIELD_NAMES)
