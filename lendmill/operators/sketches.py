"""Approximate aggregations using mergeable sketches of bounded size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    unix_date,
    xxhash64,
)

from lendmill.functions import times
from lendmill.operators.applications import filter_valid_event_times
from lendmill.operators.skew import estimate_frequent_values

QUANTILES = (25, 50, 75, 99)

# HyperLogLog precisions (log2 of the bucket count). Their standard errors are about 0.4% and 0.8%.
_APPLICATION_PRECISION = 16
_CUSTOMER_PRECISION = 14

# Error bounds: 1/2,000 of the group size for a quantile's rank, and 0.045% of all rows for a customer's count.
_QUANTILE_ACCURACY = 2_000
_TRACKED_CUSTOMERS = 6_000


def build_daily_application_sketches(applications: DataFrame) -> DataFrame:
    """Return one row per day with its ``rows_count`` and a HyperLogLog ``sketch`` of its application ids."""
    valid_applications = filter_valid_event_times(
        applications.filter(col("application_id").isNotNull())
    )
    return valid_applications.groupBy("event_date").agg(
        count("*").alias("rows_count"),
        _id_sketch("application_id", _APPLICATION_PRECISION),
    )


def estimate_distinct_applications(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct applications per day, per month and overall by merging daily sketches."""
    day = col("event_date")
    periods = {
        "day": day.cast("string"),
        "month": times.month_label(day),
        "all": lit("all"),
    }
    exploded_periods = explode(
        map_from_arrays(lit(list(periods)), array(*periods.values()))
    )
    return (
        daily_sketches.select(
            exploded_periods.alias("grain", "period"), "rows_count", "sketch"
        )
        .groupBy("grain", "period")
        .agg(
            F.sum("rows_count").alias("rows_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("applications_estimate"),
        )
    )


def estimate_active_customers(applications: DataFrame, days: int = 30) -> DataFrame:
    """Estimate distinct customers per region and day over a trailing window of ``days`` calendar days."""
    daily_sketches = (
        filter_valid_event_times(applications.filter(col("customer_id").isNotNull()))
        .groupBy("region_code", "event_date")
        .agg(
            count("*").alias("rows_count"),
            _id_sketch("customer_id", _CUSTOMER_PRECISION),
        )
    )
    trailing_window = (
        Window.partitionBy("region_code")
        .orderBy(unix_date("event_date"))
        .rangeBetween(1 - days, 0)
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch").over(trailing_window))
    return daily_sketches.select(
        "region_code", "event_date", "rows_count", estimate.alias("customers_estimate")
    )


def estimate_amount_quantiles(applications: DataFrame) -> DataFrame:
    """Estimate quantiles of the finite requested amounts per product and risk level."""
    amount = col("requested_amount")
    group_quantiles = (
        applications.filter(F.abs(amount) < float("inf"))
        .groupBy("product_type", "risk_level")
        .agg(
            count("*").alias("amounts_count"),
            percentile_approx(
                amount,
                [percentile / 100 for percentile in QUANTILES],
                _QUANTILE_ACCURACY,
            ).alias("found"),
        )
    )
    quantile_columns = {
        f"p{percentile}_amount": col("found")[i]
        for i, percentile in enumerate(QUANTILES)
    }
    return group_quantiles.withColumns(quantile_columns).drop("found")


def estimate_frequent_customers(applications: DataFrame) -> DataFrame:
    """Find heavy-hitter customers in a single pass, without shuffling by key.

    The result includes every customer with at least 0.2% of the rows and none with less than 0.1%. The threshold
    is midway between the two, and the margin on each side exceeds the sketch's error bound.
    """
    customer_id = col("customer_id")
    counts = estimate_frequent_values(
        applications.filter(customer_id.isNotNull()), customer_id, _TRACKED_CUSTOMERS
    )
    return counts.filter(col("estimate") >= 0.0015 * col("total")).toDF(
        "customer_id", "rows_estimate", "total_rows"
    )


def _id_sketch(column: str, precision: int) -> Column:
    # Ids are hashed first because the sketch would ignore an empty string.
    return hll_sketch_agg(xxhash64(column), precision).alias("sketch")
