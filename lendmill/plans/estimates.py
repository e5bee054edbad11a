"""Fast approximate aggregations over the application history, each with a known error bound."""

from pyspark.sql import DataFrame, SparkSession

from lendmill.operators import sketches
from lendmill.plans import tables
from lendmill.scratch import create_scratch_folder
from lendmill.sources import datasets


def approx_distinct_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate distinct applications per day, per month and overall.

    An ID seen on several days is counted once per period, so the estimates are not additive. Relative error is
    within 3%; ``rows_count`` is exact.
    """
    daily_sketches_df = sketches.build_daily_application_sketches(
        tables.applications(spark, data_dir)
    )
    return sketches.estimate_distinct_applications(
        datasets.write_parquet(
            daily_sketches_df, create_scratch_folder(spark, "sketches"), "daily"
        )
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers who applied in each region over a trailing 30-day window.

    One row per region and day with applications. The window uses calendar days, and relative error is within 5%.
    """
    return sketches.estimate_active_customers(tables.applications(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate requested amount quantiles per product and risk level.

    Each quantile is an observed value with a rank error of at most 0.5%. Missing and infinite amounts are
    excluded.
    """
    return sketches.estimate_amount_quantiles(tables.applications(spark, data_dir))


def approx_frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter customers by application volume, such as pooled and agent accounts.

    The result includes every customer with at least 0.2% of the rows and none with less than 0.1%. The error in
    each count is at most 0.1% of the total row count.
    """
    return sketches.estimate_frequent_customers(tables.applications(spark, data_dir))
