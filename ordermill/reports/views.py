"""The nine analytical views, each aggregating order lines with the shared measure definitions.

Every view is a hash aggregation with map-side partial aggregation, so skew on a customer or region
adds no cost. Each is sorted for presentation; Spark eliminates that sort when a view is aggregated,
joined or sorted again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions import measures as m


def summarize(
    orders: DataFrame, group_by: Sequence[Column | str], **measures: Column
) -> DataFrame:
    """Group and aggregate order lines, aliasing each measure to its keyword argument name."""
    return orders.groupBy(*group_by).agg(
        *(expr.alias(name) for name, expr in measures.items())
    )


class View:
    """An aggregate view defined by SQL expressions. Call it on order lines to get its rows."""

    def __init__(
        self,
        by: Sequence[str],
        order: str | None = None,
        descending: bool = False,
        **measures: str,
    ) -> None:
        self._by = by
        self._order = order
        self._descending = descending
        self._measures = [f"{measure} AS {name}" for name, measure in measures.items()]

    def __call__(self, orders: DataFrame) -> DataFrame:
        df = orders.groupBy(*map(F.expr, self._by)).agg(*map(F.expr, self._measures))
        return (
            df.orderBy(self._order, ascending=not self._descending)
            if self._order
            else df
        )

    def statement(self, table_name: str) -> str:
        """Return the view's SQL query against ``table_name``."""
        clauses = [
            f"SELECT {', '.join([*self._by, *self._measures])} FROM {table_name} GROUP BY ALL"
        ]
        if self._order:
            clauses.append(
                f"ORDER BY {self._order} {'DESC' if self._descending else 'ASC'}"
            )
        return " ".join(clauses)


daily_summary = View(
    ["order_date"],
    order="order_date",
    order_count=m.ORDER_COUNT,
    line_item_count=m.LINE_COUNT,
    total_units=m.UNITS,
    total_revenue=m.REVENUE,
    total_profit=m.PROFIT,
    avg_discount=m.MEAN_DISCOUNT,
)

monthly_summary = View(
    [f"{m.ORDER_MONTH} AS month"],
    order="month",
    order_count=m.ORDER_COUNT,
    unique_customers=m.CUSTOMER_COUNT,
    total_units=m.UNITS,
    total_revenue=m.REVENUE,
    total_profit=m.PROFIT,
    avg_discount=m.MEAN_DISCOUNT,
    profit_margin_pct=m.MARGIN_PCT,
)

category_performance = View(
    ["category", "sub_category"],
    order="total_revenue",
    descending=True,
    total_orders=m.ORDER_COUNT,
    total_units_sold=m.UNITS,
    total_revenue=m.REVENUE,
    total_profit=m.PROFIT,
    profit_margin_pct=m.MARGIN_PCT,
    avg_sale_amount=m.MEAN_SALE,
    avg_discount=m.MEAN_DISCOUNT,
)

regional_performance = View(
    ["region", "state", "segment"],
    order="total_revenue",
    descending=True,
    order_count=m.ORDER_COUNT,
    unique_customers=m.CUSTOMER_COUNT,
    total_revenue=m.REVENUE,
    total_profit=m.PROFIT,
    profit_margin_pct=m.MARGIN_PCT,
)

# avg_order_value is a mean per order line; the name is kept for dashboard compatibility.
customer_segments = View(
    ["segment"],
    order="total_revenue",
    descending=True,
    customer_count=m.CUSTOMER_COUNT,
    order_count=m.ORDER_COUNT,
    total_revenue=m.REVENUE,
    total_profit=m.PROFIT,
    avg_order_value=m.MEAN_SALE,
    avg_discount=m.MEAN_DISCOUNT,
)

shipping_analysis = View(
    ["ship_mode"],
    order="order_count",
    descending=True,
    order_count=m.ORDER_COUNT,
    avg_ship_days=m.MEAN_SHIP_DAYS,
    total_revenue=m.REVENUE,
    total_profit=m.PROFIT,
)

# A customer with multiple name spellings or segments gets one row per combination.
top_customers = View(
    ["customer_id", "customer_name", "segment"],
    order="total_revenue",
    descending=True,
    order_count=m.SMALL_GROUP_ORDER_COUNT,
    total_items=m.UNITS,
    total_revenue=m.REVENUE,
    total_profit=m.PROFIT,
    first_order="min(order_date)",
    last_order="max(order_date)",
)

discount_impact = View(
    [f"{m.DISCOUNT_BAND} AS discount_band"],
    order="discount_band",
    row_count=m.LINE_COUNT,
    total_revenue=m.REVENUE,
    total_profit=m.PROFIT,
    profit_margin_pct=m.MARGIN_PCT,
)

# whitespace_names only detects leading or trailing spaces, not other whitespace characters.
data_quality = View(
    [],
    total_rows=m.LINE_COUNT,
    missing_postal_codes="count_if(coalesce(postal_code, '') = '')",
    missing_discounts="count_if(discount IS NULL)",
    whitespace_names="count_if(startswith(customer_name, ' ') OR endswith(customer_name, ' '))",
    zero_sales="count_if(sales = 0)",
    earliest_order="min(order_date)",
    latest_order="max(order_date)",
    unique_orders=m.ORDER_COUNT,
    unique_customers=m.CUSTOMER_COUNT,
    unique_products="count(DISTINCT product_id)",
)

VIEWS = {
    "daily_summary": daily_summary,
    "monthly_summary": monthly_summary,
    "category_performance": category_performance,
    "regional_performance": regional_performance,
    "customer_segments": customer_segments,
    "shipping_analysis": shipping_analysis,
    "top_customers": top_customers,
    "discount_impact": discount_impact,
    "data_quality": data_quality,
}
