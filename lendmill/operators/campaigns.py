"""Marketing campaign metrics: reach, follow-ups, call centre load and application attribution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count_if,
    lit,
    posexplode,
    sqrt,
    struct,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from lendmill.functions import rules, times
from lendmill.functions.identifiers import client_to_customer_id
from lendmill.operators.applications import aggregate_submissions
from lendmill.operators.ordered import asof_join, with_running_aggregates_by_block
from lendmill.operators.rows import with_column_evaluated_once
from lendmill.operators.skew import detect_hot_keys

ATTRIBUTION_WINDOW_SEC = 7 * times.DAY
CONVERSION_WINDOW_SEC = 3 * times.DAY


def with_valid_call_time(calls: DataFrame) -> DataFrame:
    """Parse ``call_time`` into a ``called_at`` timestamp and drop calls without a valid time."""
    parsed = with_column_evaluated_once(
        calls, "called_at", times.parse_plain_time(col("call_time"))
    )
    return parsed.filter(col("called_at").isNotNull())


def get_customer_contacts(calls: DataFrame) -> DataFrame:
    """Return answered calls that have a valid customer ID and call time."""
    answered = with_valid_call_time(calls.filter(col("call_status") == "answered"))
    contacts = answered.select(
        client_to_customer_id(col("client_id")).alias("customer_id"),
        "call_id",
        "campaign_type",
        "called_at",
    )
    return contacts.filter(col("customer_id").isNotNull())


def build_funnel(calls: DataFrame) -> DataFrame:
    """Count the clients called, reached and interested per campaign and region."""
    status = col("call_status")
    has_client_id = col("client_id").isNotNull()
    is_answered = rules.is_answered(status)
    per_client = calls.groupBy("campaign_type", "region_code", "client_id").agg(
        F.count("*").alias("calls"),
        count_if(is_answered).alias("answered"),
        bool_or(rules.reached_interested_client(status, col("client_response"))).alias(
            "interested"
        ),
        F.sum(
            when(
                is_answered & (col("duration_sec") > 0), col("duration_sec")
            ).otherwise(0)
        ).alias("talk_sec"),
    )
    funnel = per_client.groupBy("campaign_type", "region_code").agg(
        F.sum("calls").alias("calls_count"),
        F.sum("answered").alias("answered_count"),
        F.count("client_id").alias("clients_called"),
        count_if(has_client_id & (col("answered") > 0)).alias("clients_reached"),
        count_if(has_client_id & col("interested")).alias("clients_interested"),
        F.sum("talk_sec").alias("talk_sec"),
    )
    return funnel.withColumn(
        "interest_rate", try_divide("clients_interested", "clients_reached")
    )


def compute_follow_up_delays(calls: DataFrame) -> DataFrame:
    """Match each call that requires a follow-up to the client's next call and compute the delay in seconds."""
    valid_calls = with_valid_call_time(calls.filter(col("client_id").isNotNull()))
    calls_to_follow_up = valid_calls.filter("follow_up_required").select(
        "call_id", "client_id", "called_at"
    )
    next_calls = valid_calls.selectExpr(
        "client_id",
        "call_id AS next_call_id",
        "call_status AS next_call_status",
        "called_at AS next_at",
    )
    is_hot_key = detect_hot_keys(calls, ["client_id"])
    matched = asof_join(
        calls_to_follow_up,
        next_calls,
        "client_id",
        "called_at",
        "next_at",
        busy=is_hot_key,
        later=True,
        same_second=False,
    )
    return matched.withColumn(
        "delay_sec", times.seconds_between(col("called_at"), col("next_at"))
    ).drop("next_at")


def compute_peak_concurrency(calls: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent calls per region and day, and when it was first reached.

    Starts and ends are pre-aggregated per second, so each region has at most 86,400 rows per day.
    """
    start = unix_seconds("called_at")
    boundaries = with_valid_call_time(calls.filter(col("duration_sec") > 0)).select(
        "region_code",
        posexplode(array(start, start + col("duration_sec"))).alias("is_end", "second"),
    )
    per_second = boundaries.groupBy("region_code", "second").agg(
        F.sum(1 - col("is_end")).alias("starts"), F.sum("is_end").alias("ends")
    )
    day = times.utc_date(timestamp_seconds("second"))
    delta = col("starts") - col("ends")
    totals = with_running_aggregates_by_block(
        per_second, ["region_code"], ["second"], {"before": (F.sum, delta)}, block=day
    )
    concurrency = struct(
        (zeroifnull("before") + delta).alias("calls"),
        (-col("second")).alias("earliness"),
    )
    per_day = totals.filter(col("starts") > 0).groupBy(
        "region_code", day.alias("call_date")
    )
    return per_day.agg(
        F.sum("starts").alias("calls_count"), F.max(concurrency).alias("peak")
    ).select(
        "region_code",
        "call_date",
        "calls_count",
        col("peak.calls").alias("peak_calls"),
        timestamp_seconds(-col("peak.earliness")).alias("peak_at"),
    )


def attribute_applications(
    applications: DataFrame, calls: DataFrame, within_sec: int = ATTRIBUTION_WINDOW_SEC
) -> DataFrame:
    """Attribute each submission to the customer's last answered call in the preceding ``within_sec`` seconds."""
    matched = asof_join(
        aggregate_submissions(applications),
        get_customer_contacts(calls),
        "customer_id",
        "filed_at",
        "called_at",
        busy=_detect_hot_customers(applications, calls),
        later=False,
        same_second=True,
        within_sec=within_sec,
    )
    return matched.withColumn(
        "lag_sec", times.seconds_between(col("called_at"), col("filed_at"))
    ).drop("called_at")


def compute_uplift(
    applications: DataFrame, calls: DataFrame, within_sec: int = ATTRIBUTION_WINDOW_SEC
) -> DataFrame:
    """Compute the difference in application rate between answered and unanswered calls for each campaign.

    Clients who were called but not reached serve as a proxy control group. ``z_score`` is the ``uplift`` in
    standard errors; it assumes calls are independent, so it overstates the contribution of pooled accounts.
    """
    attempts = with_valid_call_time(calls).select(
        client_to_customer_id(col("client_id")).alias("customer_id"),
        "call_id",
        "campaign_type",
        "called_at",
        rules.is_answered(col("call_status")).alias("answered"),
    )
    matched = asof_join(
        attempts.filter(col("customer_id").isNotNull()),
        aggregate_submissions(applications),
        "customer_id",
        "called_at",
        "filed_at",
        busy=_detect_hot_customers(applications, calls),
        later=True,
        same_second=True,
        within_sec=within_sec,
    )
    is_answered = col("answered")
    has_applied = col("filed_at").isNotNull().cast("int")
    group_filters = {"answered": is_answered, "unanswered": ~is_answered}
    counts = {group: count_if(condition) for group, condition in group_filters.items()}
    rates = {
        group: avg(when(condition, has_applied))
        for group, condition in group_filters.items()
    }
    uplift = rates["answered"] - rates["unanswered"]
    variance = (
        avg(has_applied)
        * (1 - avg(has_applied))
        * sum(try_divide(lit(1), count) for count in counts.values())
    )
    return matched.groupBy("campaign_type").agg(
        *(count.alias(f"{group}_count") for group, count in counts.items()),
        *(rate.alias(f"{group}_rate") for group, rate in rates.items()),
        uplift.alias("uplift"),
        try_divide(uplift, sqrt(variance)).alias("z_score"),
    )


def find_conversions(
    contacts: DataFrame, submissions: DataFrame, within_sec: int = CONVERSION_WINDOW_SEC
) -> DataFrame:
    """Match ``get_customer_contacts`` rows to the next application within ``within_sec``, dropping unmatched contacts."""
    customer_ids = contacts.select("customer_id").union(
        submissions.select("customer_id")
    )
    matched = asof_join(
        contacts,
        submissions.select("customer_id", "application_id", "submitted_at"),
        "customer_id",
        "called_at",
        "submitted_at",
        busy=detect_hot_keys(customer_ids, ["customer_id"]),
        later=True,
        same_second=True,
        within_sec=within_sec,
    )
    converted = matched.filter(col("submitted_at").isNotNull())
    return converted.select(
        "call_id", "campaign_type", "called_at", "application_id", "submitted_at"
    )


def _detect_hot_customers(applications: DataFrame, calls: DataFrame) -> Column | None:
    customer_ids = applications.select("customer_id").union(
        calls.select(client_to_customer_id(col("client_id")))
    )
    return detect_hot_keys(customer_ids, ["customer_id"])
