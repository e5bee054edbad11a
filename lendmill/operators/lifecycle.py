"""Lifecycle reports for streamed applications: decision history, documents and the manual review queue."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    array_size,
    avg,
    coalesce,
    col,
    desc,
    floor,
    lag,
    lit,
    product,
    struct,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from lendmill import schemas
from lendmill.functions import money, times
from lendmill.operators.events import explode_documents, get_latest_events
from lendmill.operators.ordered import with_running_aggregates
from lendmill.operators.percentiles import compute_duration_percentiles
from lendmill.operators.rows import get_max_row_per_key, prepend_key_hash, union_all
from lendmill.operators.skew import detect_hot_keys, look_up
from lendmill.scratch import materialize

_HAS_DECISION_FILTER = "application_id IS NOT NULL AND decision_status IS NOT NULL"


def build_decision_history(events: DataFrame) -> DataFrame:
    """Collapse each application's consecutive equal decisions into SCD Type 2 versions with no gaps or overlaps."""
    decisions = events.filter(_HAS_DECISION_FILTER).select(
        "application_id", "decision_status", *schemas.LOG_ORDER
    )
    decisions = materialize(decisions, "decisions")
    keys = ["application_id"]
    is_hot_key = detect_hot_keys(decisions, keys)
    count = (F.sum, lit(1))
    previous = (F.max, struct(*schemas.LOG_ORDER, "decision_status"))
    scanned = with_running_aggregates(
        decisions,
        keys,
        schemas.LOG_ORDER,
        {"position": count, "previous": previous},
        is_hot_key,
    )
    starts = scanned.filter(
        ~col("decision_status").eqNullSafe(col("previous.decision_status"))
    ).select(
        "application_id",
        zeroifnull("position").alias("position"),
        "decision_status",
        "msg_timestamp",
    )
    ends = decisions.groupBy("application_id").agg(F.count("*").alias("position"))

    # Each boundary (the start of a run or the end of an application's events) closes the previous run.
    previous_run = (F.max, struct("position", "decision_status", "msg_timestamp"))
    boundaries = with_running_aggregates(
        union_all([starts, ends]),
        keys,
        ["position"],
        {"version_no": count, "run": previous_run},
        is_hot_key,
    )
    return boundaries.filter(col("run").isNotNull()).select(
        "application_id",
        "version_no",
        "run.decision_status",
        col("run.msg_timestamp").alias("valid_from"),
        col("msg_timestamp").alias("valid_to"),
        col("msg_timestamp").isNull().alias("is_current"),
        (col("position") - col("run.position")).alias("events_count"),
    )


def compute_review_turnaround(events: DataFrame) -> DataFrame:
    """Compute exact duration percentiles of completed manual reviews, grouped by start month."""
    reviews = build_decision_history(events).filter(
        (col("decision_status") == "manual_review") & ~col("is_current")
    )
    with_month = reviews.withColumn(
        "review_month", times.month_label(times.utc_date(col("valid_from")))
    )
    duration_sec = times.seconds_between(col("valid_from"), col("valid_to"))
    return compute_duration_percentiles(
        with_month, ["review_month"], duration_sec, "reviews_count"
    )


def review_survival(events: DataFrame) -> DataFrame:
    """Estimate the share of manual reviews still undecided, by risk level and whole hours elapsed.

    This is the Kaplan-Meier estimate over each application's first review. Unlike ``compute_review_turnaround``,
    it includes right-censored reviews: those still open at the last event, which are the longest ones.
    """
    sent_at = col("msg_timestamp")
    status = col("decision_status")
    started_at = col("started")
    decisions = materialize(events.filter(_HAS_DECISION_FILTER), "decisions")
    censor_time = decisions.agg(unix_seconds(F.max(sent_at))).first()[0]
    first_reviews = (
        decisions.filter(status == "manual_review")
        .groupBy(*prepend_key_hash("application_id"))
        .agg(F.min(struct(*schemas.LOG_ORDER, "scoring_risk_level")).alias("first"))
        .select(
            "application_id",
            col("first.msg_timestamp").alias("started"),
            "first.scoring_risk_level",
        )
    )
    reviews = materialize(first_reviews, "reviews")
    final_decisions = decisions.filter(status.isin(*schemas.FINAL_DECISIONS)).select(
        "application_id", sent_at
    )
    review_events = union_all(
        [
            reviews,
            look_up(final_decisions, reviews, ["application_id"]).filter(
                sent_at >= started_at
            ),
        ]
    )
    outcomes = review_events.groupBy(*reviews.columns).agg(
        unix_seconds(F.min(sent_at)).alias("decided")
    )

    hours_waited = floor(
        (coalesce("decided", lit(censor_time)) - unix_seconds(started_at)) / times.HOUR
    )
    hourly_counts = outcomes.groupBy(
        "scoring_risk_level", hours_waited.alias("hours_waited")
    ).agg(F.count("*").alias("leaving"), F.count("decided").alias("decided_count"))
    hour_window = Window.partitionBy("scoring_risk_level").orderBy("hours_waited")
    at_risk_count = F.sum("leaving").over(hour_window.orderBy(desc("hours_waited")))
    return hourly_counts.withColumn("waiting_count", at_risk_count).select(
        "scoring_risk_level",
        "hours_waited",
        "waiting_count",
        "decided_count",
        product(1 - col("decided_count") / col("waiting_count"))
        .over(hour_window)
        .alias("undecided_share"),
    )


def compute_verification_times(events: DataFrame) -> DataFrame:
    """Compute exact percentiles of each application's time from first pending to first verified, per document type."""
    documents = explode_documents(events.filter(col("application_id").isNotNull()))

    def first_seen(status: str) -> Column:
        return F.min(
            when(col("document_status") == status, col("msg_timestamp"))
        ).alias(status)

    status_times = documents.groupBy("application_id", "document_type").agg(
        first_seen("pending"), first_seen("verified")
    )
    duration_sec = times.seconds_between(col("pending"), col("verified"))
    return compute_duration_percentiles(
        status_times.filter("verified > pending"),
        ["document_type"],
        duration_sec,
        "verified_count",
    )


def document_completeness(events: DataFrame) -> DataFrame:
    """List the missing and unverified document types in each application's latest event."""
    known_types = lit(sorted(schemas.DOCUMENT_TYPES))

    def extract_known_types(documents: Column) -> Column:
        return array_intersect(known_types, coalesce(documents["type"], array()))

    present_types = extract_known_types(col("documents"))
    verified_types = extract_known_types(
        F.filter("documents", lambda document: document["status"] == "verified")
    )
    return get_latest_events(events).select(
        "application_id",
        "decision_status",
        array_join(array_except(known_types, present_types), ",").alias(
            "missing_types"
        ),
        array_join(array_except(present_types, verified_types), ",").alias(
            "unverified_types"
        ),
        array_size(verified_types).alias("verified_count"),
    )


def compute_manual_review_backlog(messages: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the application count and loan amount in manual review at the end of each day in ``messages``.

    Events are deduplicated to the latest per application and day, then converted to daily backlog
    deltas. Both windows therefore have at most one row per calendar day in each partition.
    """
    day = times.utc_date(col("msg_timestamp")).alias("backlog_date")
    is_in_review = (col("decision_status") == "manual_review").cast("long")
    measures = {
        "waiting_count": is_in_review,
        "waiting_amount": is_in_review * zeroifnull("loan_amount"),
    }
    states = events.filter(_HAS_DECISION_FILTER).select(
        "application_id",
        day,
        *schemas.LOG_ORDER,
        *(value.alias(name) for name, value in measures.items()),
    )
    end_of_day_states = get_max_row_per_key(
        states, ["application_id", "backlog_date"], schemas.LOG_ORDER
    )
    application_window = Window.partitionBy(
        *prepend_key_hash("application_id")
    ).orderBy("backlog_date")
    deltas = end_of_day_states.select(
        "backlog_date",
        *(
            (col(name) - lag(name, default=0).over(application_window)).alias(name)
            for name in measures
        ),
    )
    grouped_by_day = union_all([deltas, messages.select(day)]).groupBy("backlog_date")
    net_deltas = grouped_by_day.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in measures)
    )
    return net_deltas.withColumns(
        {name: F.sum(name).over(Window.orderBy("backlog_date")) for name in measures}
    )


def compare_with_batch(applications: DataFrame, events: DataFrame) -> DataFrame:
    """Compare volume, approval rate and mean amount between batch rows and streamed applications."""
    is_approved = col("decision_status").eqNullSafe("approved").cast("int")
    batch = applications.select(
        "region_code",
        "risk_level",
        is_approved.alias("batch_approved"),
        zeroifnull("requested_amount").alias("batch_amount"),
    )
    stream = get_latest_events(events).select(
        "region_code",
        col("scoring_risk_level").alias("risk_level"),
        is_approved.alias("stream_approved"),
        zeroifnull("loan_amount").cast("double").alias("stream_amount"),
    )
    counts = {source: F.count(f"{source}_approved") for source in ("batch", "stream")}
    amounts = {
        source: money.sum_to_number(money.exact_sum(col(f"{source}_amount")))
        for source in counts
    }
    return (
        union_all([batch, stream])
        .groupBy("region_code", "risk_level")
        .agg(
            *(counts[source].alias(f"{source}_count") for source in counts),
            *(
                avg(f"{source}_approved").alias(f"{source}_approval_rate")
                for source in counts
            ),
            *(
                try_divide(amounts[source], counts[source]).alias(
                    f"{source}_avg_amount"
                )
                for source in counts
            ),
        )
    )
