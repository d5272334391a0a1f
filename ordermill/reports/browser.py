"""Row-level browsing of the order table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def browse_orders(
    orders: DataFrame,
    filters: Mapping[str, Any],
    page_size: int = 100,
    after: tuple[dt.date, int] | None = None,
) -> DataFrame:
    """Return a page of lines whose columns equal ``filters``, newest first, with ``total_matches``.

    Uses keyset pagination: for the next page, pass the last line's ``order_date`` and ``row_id`` as
    ``after``. Unlike an offset, this costs the same at any page depth, because each task keeps only
    its top ``page_size`` rows.
    """
    filtered_df = orders
    for name, value in filters.items():
        filtered_df = filtered_df.filter(F.col(name) == value)
    remaining = filtered_df
    if after:
        last_date, last_id = after
        remaining = remaining.filter(F.col("order_date") <= last_date)
        remaining = remaining.filter(
            (F.col("order_date") < last_date) | (F.col("row_id") < last_id)
        )
    sort_order = [F.desc("order_date"), F.desc("row_id")]
    return (
        remaining.orderBy(*sort_order)
        .limit(page_size)
        .select(
            F.row_number().over(Window.orderBy(*sort_order)).alias("place"),
            filtered_df.agg(F.count("*")).scalar().alias("total_matches"),
            "*",
        )
    )
