"""Customer metrics across applications, loan events and calls. Pooled accounts are treated as regular customers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    row_number,
    trunc,
    unix_seconds,
    when,
    zeroifnull,
)

from lendmill.functions import money, rules, times
from lendmill.functions.identifiers import client_to_customer_id
from lendmill.operators.applications import aggregate_submissions
from lendmill.operators.ordered import asof_join, with_running_aggregates_by_block
from lendmill.operators.rows import prepend_key_hash, join_null_safe, union_all
from lendmill.operators.skew import detect_hot_keys, look_up
from lendmill.scratch import materialize

VELOCITY_WINDOWS = {
    "prior_1h": times.HOUR,
    "prior_24h": times.DAY,
    "prior_30d": 30 * times.DAY,
}
REAPPLICATION_WINDOW_SEC = 30 * times.DAY


def build_overview(
    applications: DataFrame, events: DataFrame, calls: DataFrame
) -> DataFrame:
    """Return one row per customer found in any of the three sources, with activity counts and latest timestamps.

    The sources are unioned and aggregated rather than joined, after pre-aggregating to one row per application.
    """
    application_activity = applications.groupBy(
        "customer_id", col("application_id").alias("applied_id")
    ).agg(
        bool_or(_is_approved()).alias("approved"),
        F.max(times.parse_plain_time(col("event_time"))).alias("applied_at"),
    )
    event_activity = events.groupBy(
        "customer_id", col("application_id").alias("streamed_id")
    ).agg(F.max("submitted_at").alias("submitted_at"))
    call_activity = calls.select(
        client_to_customer_id(col("client_id")).alias("customer_id"),
        rules.is_answered(col("call_status")).alias("answered"),
        times.parse_plain_time(col("call_time")).alias("called_at"),
    )
    return (
        union_all([application_activity, event_activity, call_activity])
        .filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            count("applied_id").alias("applications_count"),
            count_if(col("approved") & col("applied_id").isNotNull()).alias(
                "approved_count"
            ),
            F.max("applied_at").alias("last_applied_at"),
            count("streamed_id").alias("streamed_count"),
            F.max("submitted_at").alias("last_submitted_at"),
            count("answered").alias("calls_count"),
            count_if("answered").alias("answered_count"),
            F.max("called_at").alias("last_called_at"),
        )
    )


def summarise_history(applications: DataFrame) -> DataFrame:
    """Return the application row count, rejection count and average credit score for each customer."""
    return (
        applications.filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            count("*").alias("history_count"),
            count_if(col("decision_status") == "rejected").alias("history_rejected"),
            avg("credit_score").alias("history_avg_score"),
        )
    )


def top_by_region(applications: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each region's ``top_n`` customers by approved amount, with their share of the regional total.

    Spark applies the rank limit in every task before it shuffles by region.
    """
    amount = col("approved_amount")
    approved = applications.filter(
        _is_approved() & (amount > 0) & (amount < float("inf"))
    )
    loans = (
        approved.filter("customer_id IS NOT NULL AND application_id IS NOT NULL")
        .groupBy("region_code", "customer_id", "application_id")
        .agg(F.max(amount).alias("approved_amount"))
    )
    total = money.sum_to_number(money.exact_sum(amount))
    customer_totals = loans.groupBy("region_code", "customer_id").agg(
        count("*").alias("loans_count"), total.alias("approved_total")
    )
    rank_window = Window.partitionBy("region_code").orderBy(
        desc("approved_total"), "customer_id"
    )
    top_customers = customer_totals.withColumn(
        "rank_no", row_number().over(rank_window)
    ).filter(col("rank_no") <= top_n)
    region_totals = loans.groupBy("region_code").agg(total.alias("region_total"))
    return join_null_safe(top_customers, region_totals, ["region_code"]).select(
        "region_code",
        "rank_no",
        "customer_id",
        "loans_count",
        "approved_total",
        (col("approved_total") / col("region_total")).alias("region_share"),
    )


def application_velocity(applications: DataFrame) -> DataFrame:
    """For each submission, count the customer's submissions in the preceding hour, day and 30 days.

    Each count is the difference of two running totals: submissions before this one minus those before the lookback window.
    """
    submissions = aggregate_submissions(applications)
    is_hot_key = detect_hot_keys(applications, ["customer_id"])
    if is_hot_key is None:
        return _velocity_in_one_window(submissions)
    return _velocity_in_one_window(submissions.filter(~is_hot_key)).unionByName(
        _velocity_by_day(submissions.filter(is_hot_key))
    )


def find_reapplications(
    applications: DataFrame, within_sec: int = REAPPLICATION_WINDOW_SEC
) -> DataFrame:
    """Match each rejected submission to the customer's next one, with the delay and whether it was approved."""
    rejections = applications.filter(col("decision_status") == "rejected")
    rejected = aggregate_submissions(rejections).withColumnRenamed(
        "filed_at", "rejected_at"
    )
    next_submissions = aggregate_submissions(
        applications, next_approved=bool_or(_is_approved())
    )
    matched = asof_join(
        rejected,
        next_submissions.withColumnRenamed("application_id", "next_application_id"),
        "customer_id",
        "rejected_at",
        "filed_at",
        busy=detect_hot_keys(applications, ["customer_id"]),
        later=True,
        same_second=False,
        within_sec=within_sec,
    )
    wait_sec = times.seconds_between(col("rejected_at"), col("filed_at"))
    return matched.select(
        *rejected.columns,
        "next_application_id",
        wait_sec.alias("wait_sec"),
        "next_approved"
    )


def compute_retention(applications: DataFrame) -> DataFrame:
    """Compute monthly retention, grouping customers into cohorts by the month of their first application.

    A customer is active in any month in which they submit an application; later versions of it do not count.
    Rows are deduplicated by customer and month first, so each window partition holds one row per month.
    """
    month = trunc(times.utc_date(col("filed_at")), "month")
    active_months = (
        aggregate_submissions(applications)
        .select("customer_id", month.alias("month"))
        .distinct()
    )
    cohorts = (
        active_months.withColumn(
            "cohort",
            F.min("month").over(Window.partitionBy(*prepend_key_hash("customer_id"))),
        )
        .groupBy("cohort", "month")
        .agg(count("*").alias("customers_count"))
    )
    # Every customer in a cohort is active in its first month, so the maximum count is the cohort size.
    cohort_size = F.max("customers_count").over(Window.partitionBy("cohort"))
    return cohorts.select(
        times.month_label(col("cohort")).alias("cohort_month"),
        (times.month_index(col("month")) - times.month_index(col("cohort"))).alias(
            "months_later"
        ),
        "customers_count",
        (col("customers_count") / cohort_size).alias("retained_share"),
    )


def _velocity_in_one_window(submissions: DataFrame) -> DataFrame:
    customer_window = Window.partitionBy(*prepend_key_hash("customer_id")).orderBy(
        "second"
    )

    def count_before(lookback_sec: int) -> Column:
        # An expanding frame is aggregated in one pass; a sliding frame is recomputed for every row.
        return count("*").over(
            customer_window.rangeBetween(Window.unboundedPreceding, -lookback_sec - 1)
        )

    running_counts = {
        name: count_before(seconds)
        for name, seconds in {"earlier": 0, **VELOCITY_WINDOWS}.items()
    }
    with_counts = submissions.withColumn(
        "second", unix_seconds("filed_at")
    ).withColumns(running_counts)
    return with_counts.select(
        *submissions.columns,
        *((col("earlier") - col(name)).alias(name) for name in VELOCITY_WINDOWS)
    )


def _velocity_by_day(submissions: DataFrame) -> DataFrame:
    """Compute velocity for hot keys by probing the running total at each submission time and at each window start."""
    submissions = materialize(submissions, "busy")
    key_cols = ["customer_id", "filed_at"]
    lookback = col("span")
    probes = (
        submissions.groupBy(*key_cols)
        .count()
        .withColumn("span", explode(lit([0, *VELOCITY_WINDOWS.values()])))
        .withColumns(
            {
                "second": unix_seconds("filed_at") - lookback,
                "added": when(lookback == 0, col("count")),
            }
        )
    )
    day = floor(col("second") / times.DAY)
    totals = with_running_aggregates_by_block(
        probes,
        ["customer_id"],
        ["second", "added"],
        {"total": (F.sum, col("added"))},
        day,
    )

    def count_before(lookback_sec: int) -> Column:
        return zeroifnull(F.max(when(lookback == lookback_sec, col("total"))))

    prior_counts = (
        (count_before(0) - count_before(seconds)).alias(name)
        for name, seconds in VELOCITY_WINDOWS.items()
    )
    return look_up(
        submissions,
        materialize(totals.groupBy(*key_cols).agg(*prior_counts), "priors"),
        key_cols,
    )


def _is_approved() -> Column:
    return col("decision_status").eqNullSafe("approved")
