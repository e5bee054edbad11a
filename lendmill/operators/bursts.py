"""Sessionize each customer's loan events into bursts separated by an inactivity gap.

Bursts are computed from *marks*: events pre-aggregated to one row per customer, application and time slot.
A slot is as long as the session gap, so its events always belong to one burst. Only the slots need sorting, and
even a pooled account has at most 48 per day. The marks are then joined to their bursts in parallel.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    row_number,
    sequence,
    when,
    zeroifnull,
)

from lendmill.functions import times
from lendmill.operators.rows import union_all
from lendmill.operators.skew import look_up
from lendmill.scratch import materialize

SESSION_GAP_SEC = 30 * times.MINUTE
BURST_KEY = ["customer_id", "burst_start"]

_SLOT_KEY = ["customer_id", "slot"]


def marks(events: DataFrame) -> DataFrame:
    """Aggregate events per customer, application and ``slot``. Results from separate batches can be unioned."""
    valid_events = events.dropna(
        subset=["customer_id", "application_id", "submitted_at"]
    )
    return valid_events.groupBy(
        "customer_id", _time_slot("submitted_at").alias("slot"), "application_id"
    ).agg(
        F.min("submitted_at").alias("first_at"),
        F.max("submitted_at").alias("last_at"),
        F.max("loan_amount").alias("max_loan_amount"),
    )


def find_bursts(all_marks: DataFrame) -> DataFrame:
    """Return all bursts, including those with a single application."""
    slots = materialize(
        _with_burst_start(_aggregate_slots(all_marks)).select(
            *_SLOT_KEY, "burst_start"
        ),
        "slots",
    )
    applications_count = count_distinct("application_id")
    return _aggregate_bursts(look_up(all_marks, slots, _SLOT_KEY), applications_count)


def extend(
    existing_bursts: DataFrame,
    new_marks: DataFrame,
    fetch_marks_by_time: Callable[[DataFrame], DataFrame],
    fetch_marks_by_application: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Return the bursts created, extended or merged by ``new_marks``, and the existing bursts they replace.

    A pooled account's burst may never end, so counts must be updated incrementally. When existing bursts merge,
    the largest one's count is reused and only applications not already in it are added.

    ``fetch_marks_by_time`` fetches the earlier marks from ``first_at`` to ``last_at``, and
    ``fetch_marks_by_application`` fetches those for each ``application_id``. Both may return a superset.
    """
    intervals = materialize(
        _assign_merged_bursts(existing_bursts, _aggregate_slots(new_marks)), "parts"
    )
    is_existing = col("applications_count").isNotNull()
    needs_recount = is_existing & ~col("is_largest")
    interval_slots = materialize(
        intervals.withColumn(
            "slot", explode(sequence(_time_slot("first_at"), _time_slot("last_at")))
        ),
        "slots",
    )

    def assign_to_bursts(input_marks: DataFrame, interval_filter: Column) -> DataFrame:
        slots = interval_slots.filter(interval_filter).select(*_SLOT_KEY, "burst_start")
        return look_up(
            input_marks.select(*_SLOT_KEY, "application_id"), slots, _SLOT_KEY
        ).select(*BURST_KEY, "application_id")

    candidates = assign_to_bursts(new_marks, ~is_existing).union(
        assign_to_bursts(
            fetch_marks_by_time(intervals.filter(needs_recount)), needs_recount
        )
    )
    candidates = materialize(candidates.distinct(), "joining")
    previous_marks = fetch_marks_by_application(candidates).join(
        candidates, ["customer_id", "application_id"], "left_semi"
    )
    already_counted = assign_to_bursts(
        previous_marks, is_existing & col("is_largest")
    ).distinct()
    added_applications = candidates.join(
        already_counted, [*BURST_KEY, "application_id"], "left_anti"
    )

    applications_count = zeroifnull(F.max("applications_count")) + count(
        "application_id"
    )
    replaced_bursts = intervals.filter(is_existing).selectExpr(
        "customer_id", "first_at AS burst_start", "last_at AS burst_end"
    )
    return (
        _aggregate_bursts(
            union_all([intervals, added_applications]), applications_count
        ),
        replaced_bursts,
    )


def _assign_merged_bursts(
    existing_bursts: DataFrame, new_slots: DataFrame
) -> DataFrame:
    """Assign a merged ``burst_start`` to new slots and existing bursts within one session gap of their time range."""
    time_bounds = new_slots.groupBy("customer_id").agg(
        times.add_seconds(F.min("first_at"), -SESSION_GAP_SEC).alias("reach_from"),
        times.add_seconds(F.max("last_at"), SESSION_GAP_SEC).alias("reach_to"),
    )
    overlapping_bursts = (
        existing_bursts.join(materialize(time_bounds, "reach"), "customer_id")
        .filter("burst_end >= reach_from AND burst_start <= reach_to")
        .withColumnsRenamed({"burst_start": "first_at", "burst_end": "last_at"})
    )
    intervals = _with_burst_start(
        union_all(
            [new_slots.drop("slot"), overlapping_bursts.drop("reach_from", "reach_to")]
        )
    )
    by_count_desc = Window.partitionBy(*BURST_KEY).orderBy(
        desc("applications_count"), "first_at"
    )
    return intervals.withColumn("is_largest", row_number().over(by_count_desc) == 1)


def _time_slot(timestamp_column: str) -> Column:
    return times.time_bucket(col(timestamp_column), SESSION_GAP_SEC)


def _aggregate_slots(input_marks: DataFrame) -> DataFrame:
    return input_marks.groupBy(*_SLOT_KEY).agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.max("max_loan_amount").alias("max_loan_amount"),
    )


def _with_burst_start(intervals: DataFrame) -> DataFrame:
    """Add ``burst_start`` by sessionizing each customer's ``first_at`` to ``last_at`` intervals, which may overlap."""
    by_customer = Window.partitionBy("customer_id").orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        by_customer.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = (
        times.seconds_between(max_previous_end, col("first_at")) <= SESSION_GAP_SEC
    )
    with_boundaries = intervals.withColumn(
        "burst_start", when(is_within_gap, None).otherwise(col("first_at"))
    )
    return with_boundaries.withColumn(
        "burst_start", F.max("burst_start").over(by_customer)
    )


def _aggregate_bursts(intervals: DataFrame, applications_count: Column) -> DataFrame:
    return intervals.groupBy(*BURST_KEY).agg(
        F.max("last_at").alias("burst_end"),
        applications_count.alias("applications_count"),
        F.max("max_loan_amount").alias("max_loan_amount"),
    )
