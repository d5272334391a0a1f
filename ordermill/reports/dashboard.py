"""The sales dashboard: individual queries and a combined refresh of all eleven tiles."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions import measures as m
from ordermill.functions.rounding import ratio, round_half_up
from ordermill.reports import views
from ordermill.reports.views import summarize

_CUSTOMER_COLUMNS = ["customer_id", "customer_name", "segment"]
_LABEL_COLUMNS = ["label1", "label2", "label3"]
_TOP_CUSTOMER_COUNT = 10


def kpi_summary(orders: DataFrame) -> DataFrame:
    """Return the four headline KPIs: revenue, orders, customers and margin."""
    return summarize(
        orders,
        [],
        total_revenue=m.revenue(),
        total_orders=m.orders(),
        unique_customers=m.customers(),
        profit_margin_pct=m.margin_pct(),
    )


def monthly_revenue_and_profit(orders: DataFrame) -> DataFrame:
    """Return revenue and profit per month for the line chart.

    Spark prunes the view's unused distinct counts, which also eliminates their shuffle.
    """
    return views.monthly_summary(orders).select(
        "month", "total_revenue", "total_profit"
    )


def orders_by_ship_mode(orders: DataFrame) -> DataFrame:
    """Return the order count and revenue per ship mode, highest order count first."""
    return views.shipping_analysis(orders).select(
        "ship_mode", "order_count", "total_revenue"
    )


def margin_by_sub_category(orders: DataFrame) -> DataFrame:
    """Return the profit margin of each sub-category, highest first."""
    columns = ["category", "sub_category", "profit_margin_pct"]
    return (
        views.category_performance(orders)
        .select(*columns)
        .orderBy(F.desc("profit_margin_pct"))
    )


def _revenue_from_view(
    orders: DataFrame, key: str, view_detail: Sequence[str]
) -> DataFrame:
    """Return revenue both as the sum of a view's rounded rows (as charted) and rounded once."""
    view_rows = summarize(
        orders, [key, *view_detail], shown=m.revenue(), sales=F.sum("sales")
    )
    return summarize(
        view_rows,
        [key],
        total_revenue=round_half_up(F.sum("shown"), 2),
        exact_revenue=m.revenue(),
    )


def revenue_by_category(orders: DataFrame) -> DataFrame:
    """Return revenue per category, summed both from the category view and from the order lines."""
    return _revenue_from_view(orders, "category", ["sub_category"])


def revenue_by_region(orders: DataFrame) -> DataFrame:
    """Return revenue per region, summed both from the regional view and from the order lines."""
    return _revenue_from_view(orders, "region", ["state", "segment"])


def revenue_by_segment(orders: DataFrame) -> DataFrame:
    """Return each segment's revenue and share of the total.

    The unpartitioned window processes only one row per segment.
    """
    revenue = F.col("total_revenue")
    share = ratio(revenue, F.sum(revenue).over(Window.partitionBy()))
    segments = summarize(orders, ["segment"], total_revenue=m.revenue())
    return segments.withColumn("revenue_share", share)


def top_customers_by_revenue(
    orders: DataFrame, limit: int = _TOP_CUSTOMER_COUNT
) -> DataFrame:
    """Return the customers with the highest revenue, with their rank in ``place``."""
    sort_order = [F.desc("total_revenue"), *_CUSTOMER_COLUMNS]
    top_df = views.top_customers(orders).orderBy(*sort_order).limit(limit)
    return top_df.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("place"), "*"
    )


def quarterly_trend(orders: DataFrame) -> DataFrame:
    """Return the order count and revenue per quarter, with a least-squares revenue trend line."""
    quarters = summarize(
        orders,
        [F.trunc("order_date", "quarter").alias("quarter")],
        order_count=m.orders(),
        total_revenue=m.revenue(),
    )
    # The unpartitioned window processes only one row per quarter.
    window = Window.partitionBy()
    quarter_idx = F.year("quarter") * 4 + F.quarter("quarter")
    revenue = F.col("total_revenue").cast("double")
    slope = F.regr_slope(revenue, quarter_idx).over(window)
    trend = F.avg(revenue).over(window) + slope * (
        quarter_idx - F.avg(quarter_idx).over(window)
    )
    return quarters.withColumn("trend_revenue", trend).orderBy("quarter")


@dataclass(frozen=True)
class _SumTile:
    """A tile computed only from sums. Revenue is rounded per ``view_detail``, then rolled up."""

    name: str
    labels: tuple[str, ...]
    measures: tuple[str, ...] = ("revenue",)
    view_detail: tuple[str, ...] = ()


_SUM_TILES = (
    _SumTile("monthly", ("month",), ("revenue", "profit")),
    _SumTile("category", ("category",), view_detail=("sub_category",)),
    _SumTile("region", ("region",), view_detail=("state", "segment")),
    _SumTile("segment", ("segment",)),
    _SumTile("ship_mode", ("ship_mode",)),
    _SumTile("sub_category", ("category", "sub_category"), ("margin",)),
)


def dashboard_tiles(orders: DataFrame) -> DataFrame:
    """Return all eleven tiles as rows of ``tile, label1, label2, label3, measure, value``.

    All tiles come from one DataFrame, so they reflect the same table snapshot. It is scanned three
    times (for sums, orders and customers), and the tiles from each scan share a single shuffle.
    """
    tile_dfs = (*_sum_tiles(orders), *_order_tiles(orders), *_customer_tiles(orders))
    return reduce(DataFrame.unionByName, tile_dfs)


def _label_columns(columns: Sequence[str]) -> list[Column]:
    values = [F.col(name) for name in columns] + [F.lit("")] * (
        len(_LABEL_COLUMNS) - len(columns)
    )
    return [value.alias(label) for value, label in zip(values, _LABEL_COLUMNS)]


def _tile_columns(
    tile: str, measure: str, value: Column, labels: Sequence[str] = ()
) -> list[Column]:
    return [
        F.lit(tile).alias("tile"),
        *_label_columns(labels),
        F.lit(measure).alias("measure"),
        round_half_up(value, 2).alias("value"),
    ]


def _order_tiles(orders: DataFrame) -> list[DataFrame]:
    """Build the order count tiles, counting per set of ship modes as an order may have several."""
    order_modes = summarize(
        orders, ["order_id"], modes=F.sort_array(F.collect_set("ship_mode"))
    )
    by_mode_set = summarize(order_modes, ["modes"], n=F.count("order_id"))
    by_mode = summarize(
        by_mode_set.withColumn("ship_mode", F.explode_outer("modes")),
        ["ship_mode"],
        n=F.sum("n"),
    )
    return [
        by_mode_set.select(
            _tile_columns("total_orders", "orders", F.zeroifnull(F.sum("n")))
        ),
        by_mode.select(_tile_columns("ship_mode", "orders", F.col("n"), ["ship_mode"])),
    ]


def _customer_tiles(orders: DataFrame) -> list[DataFrame]:
    customers = summarize(orders, _CUSTOMER_COLUMNS, sales=F.sum("sales"))
    top_df = customers.orderBy(
        round_half_up(F.col("sales"), 2).desc(), *_CUSTOMER_COLUMNS
    ).limit(_TOP_CUSTOMER_COUNT)
    # Without revenue here, column pruning would give the customer count its own scan and shuffle.
    totals = summarize(customers, [], revenue=m.revenue(), customers=m.customers())
    kpi_cards = F.array(
        F.struct(*_tile_columns("total_revenue", "revenue", F.col("revenue"))),
        F.struct(*_tile_columns("unique_customers", "customers", F.col("customers"))),
    )
    return [
        totals.select(F.inline(kpi_cards)),
        top_df.select(
            _tile_columns("top_customers", "revenue", F.col("sales"), _CUSTOMER_COLUMNS)
        ),
    ]


def _sum_tiles(orders: DataFrame) -> list[DataFrame]:
    sums = {"sales": F.sum("sales"), "profit": F.sum("profit")}
    dimensions = ["category", "sub_category", "region", "state", "segment", "ship_mode"]
    base_agg = summarize(
        orders, [m.order_month().alias("month"), *dimensions], **sums
    ).withColumn(
        "month", F.format_string("%04d-%02d", F.year("month"), F.month("month"))
    )
    tile_structs = (
        F.struct(
            F.lit(tile.name).alias("tile"),
            *_label_columns(tile.labels),
            F.lit(list(tile.measures)).alias("measures"),
            F.struct(*_label_columns(tile.view_detail)).alias("detail"),
        )
        for tile in _SUM_TILES
    )
    group_keys = ["tile", *_LABEL_COLUMNS, "measures"]
    exploded_df = base_agg.select(F.inline(F.array(*tile_structs)), *sums)
    view_rows = summarize(exploded_df, [*group_keys, "detail"], **sums)
    metrics_df = summarize(
        view_rows,
        group_keys,
        revenue=round_half_up(F.sum(round_half_up(F.col("sales"), 2)), 2),
        profit=m.profit(),
        margin=round_half_up(m.margin_pct(), 2),
    )
    charts = (
        metrics_df.unpivot(
            group_keys, ["revenue", "profit", "margin"], "measure", "value"
        )
        .filter("array_contains(measures, measure)")
        .drop("measures")
    )
    return [
        base_agg.select(_tile_columns("profit_margin", "margin", m.margin_pct())),
        charts,
    ]
