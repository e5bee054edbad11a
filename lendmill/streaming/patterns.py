"""Streaming jobs whose results can be updated or retracted by late events.

Session windows, stream-stream joins and per-key timers would all shuffle a pooled account's events to a single
task, and would require a watermark that drops late events. Instead, each batch is reduced to *marks* (compact event
summaries), and only the results they can affect are recomputed. Marks are partitioned by time period and, where
needed, by application, so a batch reads only the relevant partitions. Every step is idempotent across restarts.

A few late events can touch most partitions, so processing a backlog in fixed-size batches would have quadratic cost.
Unless ``max_messages`` is set, the batch size scales with the backlog and the number of batches stays bounded.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

from lendmill import schemas, storage
from lendmill.concurrency import map_concurrently
from lendmill.functions import times
from lendmill.operators import bursts, campaigns, events, reviews
from lendmill.operators.rows import union_all
from lendmill.operators.skew import look_up
from lendmill.scratch import materialize
from lendmill.sources import datasets
from lendmill.sources.keyed_table import KeyedTable
from lendmill.sources.message_log import DEFAULT_BATCH_MESSAGES
from lendmill.streaming import runner

# Subdirectories of a stream's output: keyed tables for its results and state, and its event-time clock.
RESULTS = "results"
BY_TIME = "marks_by_time"
BY_APPLICATION = "marks_by_application"
_CLOCK = "clock"

_BACKLOG_BATCHES = 3


class _StreamHistory(NamedTuple):
    """Results and state persisted by a stream's previous batches."""

    results: KeyedTable
    by_time: KeyedTable
    by_application: KeyedTable


class _ResultUpdate(NamedTuple):
    """Results to upsert, and existing results to delete unless the upsert includes them."""

    results: DataFrame
    replacing: DataFrame | None = None


@dataclass(frozen=True)
class _Pattern:
    """Defines how to extract a batch's marks and compute an update from the marks, batch number and history."""

    mark: Callable[[DataFrame], DataFrame]
    update: Callable[[DataFrame, int, _StreamHistory], _ResultUpdate]
    mark_time: str
    result_keys: list[str]
    result_time: str | None = None
    looks_up_applications: bool = True


def track_bursts(
    messages: DataFrame, checkpoint: str, output: str, max_messages: int | None = None
) -> None:
    """Incrementally maintain each customer's application bursts. A late event may merge two bursts."""

    def compute_update(
        new_marks: DataFrame, batch_no: int, history: _StreamHistory
    ) -> _ResultUpdate:
        if not history.results.exists():
            return _ResultUpdate(bursts.find_bursts(new_marks))

        def read_marks_during(intervals: DataFrame) -> DataFrame:
            return history.by_time.read_during(
                intervals, col("first_at"), col("last_at")
            )

        existing_bursts = history.results.read_during(
            new_marks, times.add_seconds(col("first_at"), -bursts.SESSION_GAP_SEC)
        )
        return _ResultUpdate(
            *bursts.extend(
                existing_bursts,
                new_marks,
                read_marks_during,
                history.by_application.read_near,
            )
        )

    decoded = _decode_messages(
        messages, "application_id", "customer_id", "loan_amount", "submitted_at"
    )
    pattern = _Pattern(
        bursts.marks, compute_update, "last_at", bursts.BURST_KEY, "burst_end"
    )
    _run_pattern_stream(decoded, checkpoint, output, max_messages, pattern)


def filter_reportable_bursts(results: DataFrame) -> DataFrame:
    """Return bursts with at least two applications. ``track_bursts`` also stores smaller ones, as they may still grow."""
    return results.filter(col("applications_count") >= 2)


def track_conversions(
    calls: DataFrame,
    messages: DataFrame,
    checkpoint: str,
    output: str,
    max_messages: int | None = None,
) -> None:
    """Track the first application submitted after each answered call, regardless of arrival order."""
    fields = ("customer_id", "application_id", "submitted_at")
    contacts = campaigns.get_customer_contacts(calls)
    is_call = col("call_id").isNotNull()
    bucket = col("slot")

    def extract_marks(batch: DataFrame) -> DataFrame:
        submissions = batch.select(*fields).dropna()
        event_time = coalesce("called_at", "submitted_at")
        time_columns = {
            "happened_at": event_time,
            "slot": times.time_bucket(event_time, campaigns.CONVERSION_WINDOW_SEC),
        }
        return (
            union_all([batch.filter(is_call).select(*contacts.columns), submissions])
            .distinct()
            .withColumns(time_columns)
        )

    def match_conversions(marks: DataFrame) -> _ResultUpdate:
        answered_calls = marks.filter(is_call).select(*contacts.columns)
        return _ResultUpdate(
            campaigns.find_conversions(
                answered_calls, marks.filter(~is_call)
            ).distinct()
        )

    def compute_update(
        new_marks: DataFrame, batch_no: int, history: _StreamHistory
    ) -> _ResultUpdate:
        if not history.results.exists():
            return match_conversions(new_marks)
        # A call can match in its own time bucket or the next. A match can be superseded but is never retracted.
        start, end = (
            timestamp_seconds((bucket + offset) * campaigns.CONVERSION_WINDOW_SEC)
            for offset in (-1, 2)
        )
        nearby_marks = history.by_time.read_during(new_marks, start, end)
        answered_calls = _filter_by_time_buckets(
            nearby_marks.filter(is_call),
            new_marks.filter(~is_call),
            array(bucket - 1, bucket),
        )
        candidates = _filter_by_time_buckets(
            nearby_marks.filter(~is_call),
            new_marks,
            array(bucket - 1, bucket, bucket + 1),
        )
        return match_conversions(
            union_all(
                [new_marks, materialize(answered_calls.union(candidates), "nearby")]
            )
        )

    # Treat calls as an extra log partition, with epoch seconds as offsets, so they are batched in sync with messages.
    log_order_values = col("called_at"), lit(""), lit(-1), unix_seconds("called_at")
    combined = union_all(
        [
            contacts.withColumns(dict(zip(schemas.LOG_ORDER, log_order_values))),
            _decode_messages(messages, *fields),
        ]
    )
    pattern = _Pattern(
        extract_marks,
        compute_update,
        "happened_at",
        ["call_id"],
        looks_up_applications=False,
    )
    _run_pattern_stream(combined, checkpoint, output, max_messages, pattern)


def track_review_timeouts(
    messages: DataFrame, checkpoint: str, output: str, max_messages: int | None = None
) -> None:
    """Maintain an alert for each review whose deadline passed without a decision, based on message timestamps."""
    spark = messages.sparkSession

    def advance_clock(
        batch_no: int, new_marks: DataFrame, previous_clock: Column
    ) -> Column:
        max_timestamp = new_marks.agg(
            unix_micros(greatest(F.max("last_at"), previous_clock))
        )
        micros = storage.get_or_create_json(
            spark,
            storage.join_path(output, _CLOCK, str(batch_no)),
            lambda: max_timestamp.first()[0],
        )
        return timestamp_micros(lit(micros).cast("long"))

    def find_overdue(marks: DataFrame, clock: Column) -> DataFrame:
        return reviews.find_overdue_reviews(marks).filter(col("deadline") < clock)

    def compute_update(
        new_marks: DataFrame, batch_no: int, history: _StreamHistory
    ) -> _ResultUpdate:
        if not history.results.exists():
            return _ResultUpdate(
                find_overdue(new_marks, advance_clock(batch_no, new_marks, lit(None)))
            )
        previous_micros = storage.read_json(
            spark, storage.join_path(output, _CLOCK, str(batch_no - 1))
        )
        previous_clock = timestamp_micros(lit(previous_micros).cast("long"))
        clock = advance_clock(batch_no, new_marks, previous_clock)
        # Recompute the applications in this batch, plus those whose deadline has passed since the previous batch.
        start_bounds = [
            times.add_seconds(ts, -reviews.DEADLINE_SEC)
            for ts in (coalesce(previous_clock, clock), clock)
        ]
        newly_due = history.by_time.read_during(new_marks, start_bounds[0]).filter(
            col("first_review").between(*start_bounds)
        )
        affected_ids = materialize(
            new_marks.unionByName(newly_due)
            .select("application_id")
            .dropna()
            .distinct(),
            "scope",
        )
        existing_marks, existing_alerts = (
            table.read_near(affected_ids).join(
                affected_ids, "application_id", "left_semi"
            )
            for table in (history.by_application, history.results)
        )
        return _ResultUpdate(
            find_overdue(new_marks.unionByName(existing_marks), clock), existing_alerts
        )

    decoded = _decode_messages(messages, "application_id", "decision_status")
    _run_pattern_stream(
        decoded,
        checkpoint,
        output,
        max_messages,
        _Pattern(reviews.marks, compute_update, "last_at", ["application_id"]),
    )


def read_results(spark: SparkSession, output: str) -> DataFrame:
    """Read the current results of a stream defined in this module."""
    return datasets.read_dataset(spark, storage.join_path(output, RESULTS))


def _run_pattern_stream(
    messages: DataFrame,
    checkpoint: str,
    output: str,
    max_messages: int | None,
    pattern: _Pattern,
) -> None:
    """Upsert each batch's results before appending its marks, so a retried update never sees them in the history."""
    spark = messages.sparkSession

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        marks = pattern.mark(batch)
        mark_columns = ["application_id", *marks.drop("application_id").columns]
        history = _StreamHistory(
            KeyedTable(
                spark,
                storage.join_path(output, RESULTS),
                pattern.result_keys,
                pattern.result_time,
            ),
            KeyedTable(
                spark,
                storage.join_path(output, BY_TIME),
                mark_columns,
                pattern.mark_time,
            ),
            KeyedTable(spark, storage.join_path(output, BY_APPLICATION), mark_columns),
        )
        if history.results.holds_batch(batch_no + 1):
            return
        new_marks = materialize(marks, "marks")
        if not history.results.holds_batch(batch_no):
            update = pattern.update(new_marks, batch_no, history)
            history.results.upsert(update.results, batch_no, update.replacing)
        marks_by_table = {history.by_time: new_marks}
        if pattern.looks_up_applications:
            marks_by_table[history.by_application] = new_marks.dropna(
                subset="application_id"
            )
        pending_tables = [
            table for table in marks_by_table if not table.holds_batch(batch_no)
        ]
        map_concurrently(
            spark,
            lambda table: table.append(marks_by_table[table], batch_no),
            pending_tables,
        )

    limits = (
        (DEFAULT_BATCH_MESSAGES, _BACKLOG_BATCHES)
        if max_messages is None
        else (max_messages, None)
    )
    runner.for_each_limited_batch(messages, checkpoint, output, process_batch, *limits)


def _decode_messages(messages: DataFrame, *fields: str) -> DataFrame:
    """Select the log ordering columns and event ``fields``, so micro-batches are cached and split without payloads."""
    return events.decode(messages, fields).select(*schemas.LOG_ORDER, *fields)


def _filter_by_time_buckets(
    marks: DataFrame, new_marks: DataFrame, buckets: Column
) -> DataFrame:
    """Return the marks that match a row of ``new_marks`` on customer and fall in one of its time ``buckets``."""
    join_keys = new_marks.select(
        "customer_id", explode(buckets).alias("slot")
    ).distinct()
    return look_up(
        marks, materialize(join_keys, "slots"), ["customer_id", "slot"], "left_semi"
    )
