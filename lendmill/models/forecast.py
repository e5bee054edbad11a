"""Multiplicative forecast of daily applications per product, using level, weekly seasonality and trend."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_add,
    datediff,
    exp,
    explode,
    greatest,
    lit,
    ln,
    map_from_arrays,
    percentile,
    pmod,
    sqrt,
    tanh,
    try_divide,
    when,
    zeroifnull,
)

from lendmill import schemas
from lendmill.operators.applications import filter_valid_event_times

# Half-lives of the exponential weights: short for the level, long for seasonality and the trend baseline.
_SHORT_MEMORY_DAYS, _LONG_MEMORY_DAYS = 10, 56

# A day this far from the rolling median for its weekday is an outlier, such as an outage or a promotion.
_USUAL_DEVIATION, _NEARBY_DAYS = 0.35, 28

# The trend is extrapolated at half its recent rate.
_DAMPING = 0.5


def forecast_daily_volume(
    applications: DataFrame, start: date, days: int = 14
) -> DataFrame:
    """Forecast ``days`` days from ``start`` using only earlier rows, and return forecast and actual counts.

    History is exponentially weighted by recency. Seasonality and trend are estimated across all products, which
    stabilizes low-volume ones. The first aggregation reduces the data to one row per product and day.
    """
    day = col("day")
    total = col("total")
    is_history = col("day") < 0
    by_product = Window.partitionBy("product_type")
    by_weekday = Window.partitionBy("product_type", pmod(day, lit(7)))

    def weighted_mean(name: str, half_life: int, window: Window = by_product) -> Column:
        weight = when(col("usual"), F.pow(0.5, col("age") / half_life))
        return try_divide(
            F.sum(weight * col(name)).over(window), F.sum(weight).over(window)
        )

    def level(name: str, half_life: int) -> Column:
        return try_divide(
            weighted_mean(name, half_life), weighted_mean("weekday_total", half_life)
        )

    median = percentile(total, 0.5).over(
        by_weekday.orderBy(day).rangeBetween(-_NEARBY_DAYS, _NEARBY_DAYS)
    )
    with_seasonality = (
        _daily_counts(applications, start, days)
        .withColumn(
            "total",
            F.sum(when(is_history, col("actual_count"))).over(Window.partitionBy(day)),
        )
        .withColumn(
            "usual",
            F.abs(total - median) <= _USUAL_DEVIATION * median + 2 * sqrt(median),
        )
        .withColumn("age", F.max(when(col("usual"), day)).over(by_product) - day)
        .withColumn(
            "weekday_total", weighted_mean("total", _LONG_MEMORY_DAYS, by_weekday)
        )
    )
    recent_day = weighted_mean("day", _SHORT_MEMORY_DAYS)
    baseline_day = weighted_mean("day", _LONG_MEMORY_DAYS)
    log_growth = ln(
        try_divide(
            level("total", _SHORT_MEMORY_DAYS), level("total", _LONG_MEMORY_DAYS)
        )
    )
    # Growth over only a few days is noisy, so enforce a minimum time span. tanh bounds the extrapolation.
    trend_scale = (
        _DAMPING
        * (day - recent_day)
        / greatest(recent_day - baseline_day, lit(_SHORT_MEMORY_DAYS))
    )
    forecast = (
        level("actual_count", _SHORT_MEMORY_DAYS)
        * col("weekday_total")
        * exp(tanh(log_growth * trend_scale))
    )
    return (
        with_seasonality.withColumn("forecast_count", zeroifnull(forecast))
        .filter(~is_history)
        .select(
            "product_type",
            date_add(lit(start), day).alias("event_date"),
            "actual_count",
            "forecast_count",
        )
    )


def _daily_counts(applications: DataFrame, start: date, days: int) -> DataFrame:
    """Count rows per product and ``day`` offset from ``start``, for all forecast days and earlier days with data."""
    product = col("product_type")
    observations = filter_valid_event_times(
        applications.filter(product.isin(*schemas.PRODUCTS))
    ).select(datediff("event_date", lit(start)).alias("day"), product)
    forecast_days = applications.sparkSession.range(0, days, 1, 1).select(
        col("id").cast("int"), lit(None)
    )
    counts = map_from_arrays(
        lit(list(schemas.PRODUCTS)),
        array(*(count_if(product == name) for name in schemas.PRODUCTS)),
    )
    by_day = (
        observations.filter(col("day") < days)
        .union(forecast_days)
        .groupBy("day")
        .agg(counts.alias("counts"))
    )
    return by_day.select("day", explode("counts").alias("product_type", "actual_count"))
