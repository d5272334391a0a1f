"""The 21 order line fields and the schemas for each pipeline stage, from landing to warehouse."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class Field:
    """One field of an order line: its column name, CSV header, warehouse type and constraints."""

    name: str
    header: str
    dtype: DataType = StringType()
    max_length: int | None = None
    optional: bool = False

    @property
    def landed_type(self) -> DataType:
        """The type before cleaning. Dates and the discount land as strings to be normalized."""
        if self.name == "discount" or isinstance(self.dtype, DateType):
            return StringType()
        return self.cleaned_type

    @property
    def cleaned_type(self) -> DataType:
        """The type after cleaning. Amounts stay doubles until checked for decimal overflow."""
        return DoubleType() if isinstance(self.dtype, DecimalType) else self.dtype


# Column names, CSV headers, types and length limits of the order feed, in table order.
FIELDS = (
    Field("row_id", "Row ID", LongType()),
    Field("order_id", "Order ID", max_length=20),
    Field("order_date", "Order Date", DateType()),
    Field("ship_date", "Ship Date", DateType()),
    Field("ship_mode", "Ship Mode", max_length=20),
    Field("customer_id", "Customer ID", max_length=10),
    Field("customer_name", "Customer Name", max_length=100),
    Field("segment", "Segment", max_length=20),
    Field("country", "Country", max_length=50),
    Field("city", "City", max_length=100),
    Field("state", "State", max_length=50),
    Field("postal_code", "Postal Code", max_length=10, optional=True),
    Field("region", "Region", max_length=10),
    Field("product_id", "Product ID", max_length=20),
    Field("category", "Category", max_length=20),
    Field("sub_category", "Sub-Category", max_length=20),
    Field("product_name", "Product Name", max_length=255),
    Field("sales", "Sales", DecimalType(12, 4)),
    Field("quantity", "Quantity", IntegerType()),
    Field("discount", "Discount", DecimalType(4, 2), optional=True),
    Field("profit", "Profit", DecimalType(12, 4)),
)

FIELD_NAMES = [field.name for field in FIELDS]
HEADER_LINE = ",".join(field.header for field in FIELDS)
DATE_FIELDS = [field.name for field in FIELDS if isinstance(field.dtype, DateType)]
AMOUNT_FIELDS = [field for field in FIELDS if isinstance(field.dtype, DecimalType)]
LANDED_TEXT_FIELDS = [
    field.name for field in FIELDS if field.landed_type == StringType()
]

# Sentinel for a missing postal code in cleaned data; the warehouse stores null instead.
UNKNOWN_POSTAL_CODE = "UNKNOWN"


def _struct(*columns: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns])


LANDED_LINES = _struct(
    ("file_name", StringType()),
    ("drop_date", DateType()),
    ("line_no", LongType()),
    ("line", StringType()),
)
FILE_RECORDS = _struct(
    ("drop_date", DateType()),
    ("file_name", StringType()),
    ("record_pos", LongType()),
    *((field.name, field.landed_type) for field in FIELDS),
)
LANDED_RECORDS = _struct(
    ("record_no", LongType()),
    ("drop_date", DateType()),
    *((field.name, field.landed_type) for field in FIELDS),
)
CLEANED_RECORDS = _struct(
    ("drop_date", DateType()),
    *((field.name, field.cleaned_type) for field in FIELDS),
)
STAGED_ORDERS = _struct(
    *((field.name, field.dtype) for field in FIELDS),
    ("batch_at", TimestampNTZType()),
)
ORDERS = _struct(
    *((field.name, field.dtype) for field in FIELDS),
    ("loaded_at", TimestampNTZType()),
)
