"""Daily revenue forecasts: each market's level times its channel's trend and weekly seasonality.

All three components are medians, making them robust to promotions and outages. They use the full
history, with more weight on recent days. Trend and seasonality are pooled across the channel
because a small market's own estimates would be mostly noise.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.analytics.revenue import build_daily_revenue_series
from tallyhouse.functions.money import safe_ratio
from tallyhouse.plans.gold import MARKET_KEY, MART_KEY

_SEASONALITY_KEY = ["sales_channel", "weekday"]

# The trend is estimated at a ten-week lag. With only about four weeks of lagged pairs, a single
# promotion could still dominate the estimate.
_TREND_SPAN_DAYS = 70
_TREND_SHRINKAGE_DAYS = 28
# Weight of the last observed day. Weights are integers with a minimum of 1.
_FULL_WEIGHT = 1_000_000


def _weighted_median(value: Column) -> Column:
    return F.percentile(value, 0.5, F.col("weight"))


def _fit_trend_and_seasonality(history: DataFrame) -> DataFrame:
    """Estimate daily ``growth`` and day-0 baseline revenue (``usual``) per channel and weekday.

    The trend is shrunk towards zero according to its uncertainty.
    """
    revenue = F.col("takings")
    growth = F.col("growth")
    channel_window = Window.partitionBy("sales_channel")
    lagged_revenue = F.lag(revenue, _TREND_SPAN_DAYS).over(
        channel_window.orderBy("day")
    )
    trend = _weighted_median(growth).over(channel_window)
    pair_count = F.count(growth).over(channel_window)
    trend_variance = F.variance(growth).over(channel_window) * F.try_divide(
        pair_count + _TREND_SHRINKAGE_DAYS**2, pair_count**2
    )
    return (
        history.groupBy(*_SEASONALITY_KEY, "day", "weight")
        .agg(F.sum("revenue").alias("takings"))
        .withColumn(
            "growth", F.log(safe_ratio(revenue, lagged_revenue)) / _TREND_SPAN_DAYS
        )
        .withColumn(
            "growth",
            F.coalesce(F.try_divide(trend**3, trend**2 + trend_variance), F.lit(0.0)),
        )
        .groupBy(*_SEASONALITY_KEY, "growth")
        .agg(
            _weighted_median(F.try_divide(revenue, F.exp(growth * F.col("day")))).alias(
                "usual"
            )
        )
    )


def forecast_revenue(
    daily: DataFrame,
    last_known: date,
    horizon_days: int = 28,
    half_life_days: float = 70,
) -> DataFrame:
    """Forecast revenue for ``horizon_days`` after ``last_known`` from all mart rows up to it."""
    calendar_cols = {
        "weekday": F.dayofweek("order_date"),
        "day": F.datediff("order_date", F.lit(last_known)),
    }
    weight = F.floor(_FULL_WEIGHT * F.pow(2, F.col("day") / half_life_days)) + 1
    history = (
        build_daily_revenue_series(daily, last_known)
        .withColumns(calendar_cols)
        .withColumn("weight", weight)
    )
    components = _fit_trend_and_seasonality(history)
    channel_revenue = F.col("usual") * F.exp(F.col("growth") * F.col("day"))
    levels = (
        history.join(components, _SEASONALITY_KEY)
        .groupBy(*MARKET_KEY)
        .agg(_weighted_median(F.try_divide("revenue", channel_revenue)).alias("level"))
    )
    horizon = F.sequence(
        F.lit(last_known + timedelta(1)), F.lit(last_known + timedelta(horizon_days))
    )
    forecast = F.coalesce(F.col("level") * channel_revenue, F.lit(0.0))
    return (
        levels.withColumn("order_date", F.explode(horizon))
        .withColumns(calendar_cols)
        .join(components, _SEASONALITY_KEY, "left")
        .select(*MARKET_KEY, "order_date", forecast.alias("forecast_revenue"))
    )


def join_actuals(forecast: DataFrame, daily: DataFrame) -> DataFrame:
    """Add ``actual_revenue`` to each forecast row, defaulting to 0 on days with no sales."""
    actual = F.coalesce("total_revenue", F.lit(0)).alias("actual_revenue")
    joined = forecast.join(daily, list(MART_KEY), "left")
    return joined.select(*MARKET_KEY, "order_date", actual, "forecast_revenue")
