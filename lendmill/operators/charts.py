"""Dashboard datasets: six charts with one dimension and one measure each, and a cube for the dashboard filters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    grouping_id,
    lit,
    when,
)

from lendmill.functions import money
from lendmill.operators.rows import prepend_key_hash, union_all

CUBE_DIMENSIONS = ("region_code", "product_type", "risk_level", "channel")


def apps_by_decision(cleaned_df: DataFrame) -> DataFrame:
    """Count distinct applications per decision status."""
    return _count_distinct_applications(cleaned_df, "decision_status")


def apps_by_day(cleaned_df: DataFrame) -> DataFrame:
    """Count distinct applications per day. Unlike the daily mart, this counts duplicate IDs once."""
    return _count_distinct_applications(cleaned_df, "event_date")


def approval_pct_by_risk(cleaned_df: DataFrame) -> DataFrame:
    """Compute the percentage of approved rows per risk level."""
    return (
        with_approval_pct(cleaned_df)
        .groupBy("risk_level")
        .agg(avg("approval_rate_pct").alias("approval_rate_pct"))
    )


def avg_amount_by_product(cleaned_df: DataFrame) -> DataFrame:
    """Compute the average requested amount per product."""
    avg_amount = money.sum_to_number(money.exact_sum(col("requested_amount"))) / count(
        "*"
    )
    return cleaned_df.groupBy("product_type").agg(
        avg_amount.alias("avg_requested_amount")
    )


def apps_by_scoring_risk(flat_df: DataFrame) -> DataFrame:
    """Count distinct streamed applications per scoring risk level. Accepts flattened rows or events."""
    return _count_distinct_applications(flat_df, "scoring_risk_level")


def documents_by_status(flat_df: DataFrame) -> DataFrame:
    """Count flattened rows with a non-null application ID per document status."""
    return flat_df.groupBy("document_status").agg(
        count("application_id").alias("documents_total")
    )


def with_approval_pct(cleaned_df: DataFrame) -> DataFrame:
    """Add ``approval_rate_pct`` (100 or 0), which averages to the approval percentage of any group."""
    return cleaned_df.withColumn("approval_rate_pct", col("is_approved") * 100)


def build_all_charts(cleaned_df: DataFrame, flat_df: DataFrame) -> DataFrame:
    """Union the six charts into rows of ``chart``, ``dimension`` and ``metric``. Each chart scans only two columns."""
    charts = {
        "apps_by_decision": apps_by_decision(cleaned_df),
        "apps_by_day": apps_by_day(cleaned_df),
        "approval_pct_by_risk": approval_pct_by_risk(cleaned_df),
        "avg_amount_by_product": avg_amount_by_product(cleaned_df),
        "apps_by_scoring_risk": apps_by_scoring_risk(flat_df),
        "documents_by_status": documents_by_status(flat_df),
    }
    return union_all(
        chart.toDF("dimension", "metric").select(
            lit(name).alias("chart"),
            col("dimension").cast("string"),
            col("metric").cast("double"),
        )
        for name, chart in charts.items()
    )


def build_approval_cube(cleaned_df: DataFrame) -> DataFrame:
    """Aggregate volume, exact distinct application counts and approvals for every subset of ``CUBE_DIMENSIONS``.

    ``rolled_up`` is a bitmask of the omitted dimensions, with the first dimension as the most significant bit.
    Nearly all applications fall in a single cube cell, so their counts are additive. Only those spanning
    several cells keep their ID, so most rows are pre-aggregated before the cube's 16x expansion.
    """
    application_id = col("application_id")
    additive_aggs = [
        F.sum("rows_count").alias("rows_count"),
        F.sum("approved_count").alias("approved_count"),
        money.merge_sums(col("requested")).alias("requested"),
    ]
    per_cell = cleaned_df.groupBy("application_id", *CUBE_DIMENSIONS).agg(
        count("*").alias("rows_count"),
        F.sum("is_approved").alias("approved_count"),
        money.exact_sum(col("requested_amount")).alias("requested"),
    )
    application_window = Window.partitionBy(*prepend_key_hash("application_id"))
    partial_aggs = (
        per_cell.withColumn(
            "shared_id", when(count("*").over(application_window) > 1, application_id)
        )
        .groupBy("shared_id", *CUBE_DIMENSIONS)
        .agg(
            (count(application_id) - count("shared_id")).alias("sole_ids"),
            *additive_aggs,
        )
    )
    cube = partial_aggs.cube(*CUBE_DIMENSIONS).agg(
        grouping_id().cast("int").alias("rolled_up"),
        (F.sum("sole_ids") + count_distinct("shared_id")).alias("applications_count"),
        *additive_aggs,
    )
    return cube.select(
        "rolled_up",
        *CUBE_DIMENSIONS,
        "rows_count",
        "applications_count",
        "approved_count",
        money.sum_to_number(col("requested")).alias("requested_amount_total"),
        (col("approved_count") / col("rows_count")).alias("approval_rate"),
    )


def _count_distinct_applications(df: DataFrame, dimension: str) -> DataFrame:
    return df.groupBy(dimension).agg(
        count_distinct("application_id").alias("applications_count")
    )
