"""Multiplicative daily revenue forecast: level x trend x month factor x weekday factor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.analytics.trends import build_daily_series
from ordermill.functions.rounding import ratio
from ordermill.sources.scratch import materialize

# Shrink seasonal factors towards 1, as if this many additional days had shown no effect.
_PRIOR_DAYS = 4
# Shrink growth towards 0 with this weight, in squared years, so a short history gives no trend.
_GROWTH_PRIOR = 2.0


def backtest_forecast(orders: DataFrame, horizon: int = 91) -> DataFrame:
    """Forecast each category's sales for the last ``horizon`` days, training on earlier days.

    Trend, month and weekday effects are fitted to daily line counts across all categories, which
    are robust to a few large sales. Each category's level is a median, so the forecast represents
    a typical day and its sum does not account for peak days. All fitting uses daily aggregates.
    """
    series = build_daily_series(orders, "category")
    max_date = F.max("order_date").over(Window.partitionBy("category"))
    years = (F.datediff("order_date", max_date) + horizon) / 365.25
    series = materialize(series.withColumn("years", years), "series")
    is_training = F.col("years") <= 0
    daily_totals = series.groupBy("order_date", "years").agg(
        F.sum(F.when(is_training, F.col("lines"))).cast("double").alias("known")
    )

    category_window = Window.partitionBy("category")
    level = F.median(
        F.when(is_training, ratio(F.col("total_sales"), F.col("shape")))
    ).over(category_window)
    return (
        series.join(_fit_trend_and_seasonality(daily_totals), "order_date")
        .withColumn("forecast_sales", F.round(F.zeroifnull(level * F.col("shape")), 4))
        .withColumn(
            "training_lines",
            F.sum(F.when(is_training, F.col("lines"))).over(category_window),
        )
        .filter(~is_training & (F.col("training_lines") > 0))
        .selectExpr(
            "category", "order_date", "total_sales AS actual_sales", "forecast_sales"
        )
    )


def _fit_trend_and_seasonality(daily_totals: DataFrame) -> DataFrame:
    """Return each day's trend and seasonality multiplier, fitted where ``known`` is not null."""
    # Estimate growth within each calendar month so that seasonality does not confound the trend.
    growth = (
        daily_totals.groupBy(F.month("order_date"))
        .agg(
            ratio(F.regr_sxy("known", "years"), F.avg("known")).alias("covariation"),
            F.regr_sxx("known", "years").alias("variation"),
        )
        .agg(F.zeroifnull(F.sum("covariation") / (F.sum("variation") + _GROWTH_PRIOR)))
    )
    growth_rate = max(-1.0, min(1.0, growth.first()[0]))
    daily_totals = daily_totals.withColumn("shape", F.exp(F.col("years") * growth_rate))
    for period in (F.weekday("order_date"), F.month("order_date")):
        daily_totals = daily_totals.withColumn(
            "shape", F.col("shape") * _seasonal_factor(period)
        )
    return daily_totals.select("order_date", "shape")


def _seasonal_factor(period: Column) -> Column:
    """Return a period's actual-to-fitted ratio relative to the overall ratio, shrunk towards 1."""
    expected = F.when(F.isnotnull("known"), F.col("shape"))
    period_window = Window.partitionBy(period)
    global_window = Window.partitionBy()
    period_ratio, overall_ratio = (
        ratio(F.sum("known").over(w), F.sum(expected).over(w))
        for w in (period_window, global_window)
    )
    num_days = F.count("known").over(period_window)
    return (
        num_days * F.coalesce(ratio(period_ratio, overall_ratio), F.lit(1.0))
        + _PRIOR_DAYS
    ) / (num_days + _PRIOR_DAYS)
