"""Match product returns to their most likely original sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.running import with_running_totals
from ordermill.sources.scratch import materialize

_MATCH_KEYS = ["customer_id", "product_id"]
_SORT_COLUMNS = ["order_date", "row_id"]


def match_returns(orders: DataFrame) -> DataFrame:
    """Match each return to the latest prior sale for the same customer and product, if any.

    ``units_left`` is the quantity sold minus this and earlier returns; a negative value means more
    units were returned than sold. The as-of join uses running aggregates to avoid joining each
    return to all of a high-volume customer's sales or sending all their lines to a single task.
    """
    columns = ["row_id", *_MATCH_KEYS, "order_date", "quantity", "sales"]
    return_keys = orders.filter("quantity < 0").select(*_MATCH_KEYS).distinct()
    lines = materialize(
        orders.select(*columns).join(return_keys, _MATCH_KEYS, "left_semi"), "lines"
    )
    sale = F.when(F.col("quantity") > 0, F.struct(*_SORT_COLUMNS, "quantity"))
    matched = (
        with_running_totals(
            lines, _MATCH_KEYS, _SORT_COLUMNS, sums={}, maxima={"sale": sale}
        )
        .filter("quantity < 0")
        .selectExpr(
            *columns,
            "sale_before.row_id AS sale_row_id",
            "datediff(order_date, sale_before.order_date) AS days_since_sale",
            "sale_before.quantity AS sold",
        )
    )
    sum_exprs = {"taken_back": F.col("quantity")}
    returns = with_running_totals(
        materialize(matched, "returns"), ["sale_row_id"], _SORT_COLUMNS, sum_exprs
    )
    units_left = "sold + taken_back_before + quantity AS units_left"
    return returns.selectExpr(*columns, "sale_row_id", "days_since_sale", units_left)
