"""Streaming queries, each run until it has consumed the entire stored log."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    lit,
)

from lendmill import schemas
from lendmill.functions import times
from lendmill.jobs import events as jobs
from lendmill.operators import events, offsets
from lendmill.operators.rows import union_all
from lendmill.plans import tables
from lendmill.plans.dashboard import APPS_BY_SCORING_RISK_SQL, DOCUMENTS_BY_STATUS_SQL
from lendmill.plans.sql_views import (
    DELIVERED_APPLICATIONS_SQL,
    ENVELOPE_COLUMNS_SQL,
    EVENTS_SQL,
    FLAT_EVENT_COLUMNS_SQL,
    FLAT_ROWS_SQL,
    LAST_EVENTS_SQL,
    MESSAGES_SQL,
    TIMED_CALLS_SQL,
    cleaned_sql,
)
from lendmill.scratch import allocate_scratch_paths
from lendmill.sources import datasets, deliveries
from lendmill.sources.message_log import (
    DEFAULT_BATCH_MESSAGES,
    StoredLog,
    collect_offsets,
    lookup_partition_offset,
    offsets_for_timestamp,
)
from lendmill.streaming import ingest, patterns, state

REPLAY_FROM = date(2025, 4, 1)


def _split_at_mid_offset(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split messages at the midpoint of each partition's offset range. The first half includes the midpoint."""
    min_offset = F.min("msg_offset").cast("decimal(20)")
    max_offset = F.max("msg_offset")
    in_first_half = col("msg_offset") <= lookup_partition_offset(
        collect_offsets(messages, floor((min_offset + max_offset) / 2))
    )
    return messages.filter(in_first_half), messages.filter(~in_first_half)


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream three times on one checkpoint: with half the log, with no new data, and with the remainder.

    Returns one row per partition and run, summarizing the rows appended to the output table. The second run must
    append nothing, and the three runs together must write every flattened row exactly once.
    """
    messages = tables.messages(spark, data_dir)
    log_path, checkpoint, output = allocate_scratch_paths(
        spark, "log", "checkpoint", "flat"
    )
    log = StoredLog(spark, log_path)
    first_half, second_half = _split_at_mid_offset(messages)
    run_outputs, last_batch = [], -1
    for run_no, new_messages in enumerate((first_half, None, second_half), start=1):
        if new_messages is not None:
            log.append(new_messages)
        jobs.flatten(log, checkpoint, output)
        new_rows = spark.read.parquet(output).filter(col(datasets.BATCH) > last_batch)
        (last_batch,) = new_rows.agg(
            coalesce(F.max(datasets.BATCH), lit(last_batch))
        ).first()
        run_outputs.append(
            new_rows.select(*events.FLAT_POSITION_COLUMNS, lit(run_no)).toDF(
                *schemas.LOG_POSITION, "run_no"
            )
        )
    partition_runs = (
        messages.select(*schemas.LOG_PARTITION)
        .distinct()
        .withColumn("run_no", explode(lit([1, 2, 3])))
    )
    return (
        union_all([*run_outputs, partition_runs])
        .groupBy(*schemas.LOG_PARTITION, "run_no")
        .agg(
            count("msg_offset").alias("rows_appended"),
            count_distinct("msg_offset").alias("messages_count"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
    )


STREAM_RESUME_SQL = f"""
    WITH runs AS (
        SELECT topic, msg_partition, min(msg_offset) AS lowest, max(msg_offset) AS highest, unnest([1, 2, 3]) AS run_no
        FROM loan_messages GROUP BY topic, msg_partition)
    SELECT runs.topic, runs.msg_partition, run_no, count(msg_offset) AS rows_appended,
        count(DISTINCT msg_offset) AS messages_count, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
    FROM runs LEFT JOIN {FLAT_ROWS_SQL} AS flat ON flat.topic = runs.topic AND flat.msg_partition = runs.msg_partition
        AND run_no = if(msg_offset - lowest <= highest - msg_offset, 1, 3)
    GROUP BY ALL"""


def stream_start_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log into a new flat table, starting at each partition's first message on or after ``REPLAY_FROM``.

    The date only determines the starting offsets, so an older message at a later offset is included.
    """
    log = tables.open_message_log(spark, data_dir)
    checkpoint, output = allocate_scratch_paths(spark, "checkpoint", "flat")
    jobs.flatten(
        log,
        checkpoint,
        output,
        offsets_for_timestamp(log.read(), times.utc_midnight(REPLAY_FROM)),
    )
    return datasets.read_dataset(spark, output).drop("processed_at")


STREAM_START_OFFSETS_SQL = f"""
    WITH starts AS (
        SELECT topic, msg_partition, min(msg_offset) AS first_offset
        FROM {MESSAGES_SQL} WHERE msg_timestamp >= '{REPLAY_FROM}' GROUP BY ALL)
    SELECT {FLAT_EVENT_COLUMNS_SQL}, {ENVELOPE_COLUMNS_SQL}
    FROM {FLAT_ROWS_SQL} JOIN starts USING (topic, msg_partition)
    WHERE msg_offset >= first_offset"""


def stream_rate_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the log in offset order in rate-limited batches, and return each message's batch number.

    The batch size is capped at a quarter of the log or ``DEFAULT_BATCH_MESSAGES``, whichever is smaller. The
    ``flat_rows`` column counts the rows written for each message, and is zero for a null or blank message.
    """
    log = tables.open_message_log(spark, data_dir)
    max_batch_size = min(
        max(1, math.ceil(log.read().count() / 4)), DEFAULT_BATCH_MESSAGES
    )
    checkpoint, output = allocate_scratch_paths(spark, "checkpoint", "output")
    # A table's files may not be in offset order, so fetch them all before splitting the messages into batches.
    ingest.flatten_with_receipts(
        log.stream(checkpoint, max_messages=None),
        checkpoint,
        output,
        max_messages=max_batch_size,
    )
    return ingest.count_rows_per_message(spark, output)


# The output of a rate-limited stream, excluding ``batch_no`` because it depends on the batch boundaries.
FLAT_ROWS_PER_MESSAGE_SQL = f"""
    SELECT topic, msg_partition, msg_offset, count(documents_count)::INT AS flat_rows
    FROM loan_messages LEFT JOIN {FLAT_ROWS_SQL} USING (topic, msg_partition, msg_offset)
    GROUP BY ALL"""


def stream_tolerate_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the log without failing on missing offsets, and return the offset gaps encountered.

    A gap lies between two consecutive messages in a partition, and ``resumed_at`` is the timestamp of the second.
    Blank or malformed messages do not count as gaps.
    """
    output = tables.drain_stream(spark, data_dir, ingest.flatten_with_receipts)
    return offsets.holes(ingest.read_receipts(spark, output))


STREAM_TOLERATE_LOSS_SQL = f"""
    SELECT topic, msg_partition,
        lag(msg_offset) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) + 1 AS first_missing,
        msg_offset - 1 AS last_missing, msg_offset - first_missing AS missing_count, msg_timestamp AS resumed_at
    FROM {MESSAGES_SQL}
    QUALIFY missing_count > 0"""


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the valid messages and return the dead-letter table of invalid ones.

    ``reason`` is the first failed check, in the order ``empty``, ``malformed``, ``no_application_id``,
    ``bad_amount``, ``bad_submitted_at``.
    """
    return ingest.read_dead_letters(
        spark, tables.drain_stream(spark, data_dir, ingest.route_dead_letters)
    )


STREAM_DEAD_LETTERS_SQL = f"""
    SELECT message.*,
        CASE WHEN parsed.payload IS NULL THEN 'empty'
            WHEN event IS NULL THEN 'malformed'
            WHEN application_id IS NULL THEN 'no_application_id'
            WHEN loan_amount IS NULL THEN 'bad_amount'
            WHEN submitted_at IS NULL THEN 'bad_submitted_at'
        END AS reason
    FROM {MESSAGES_SQL} AS message LEFT JOIN {EVENTS_SQL} AS parsed USING (topic, msg_partition, msg_offset)
    WHERE reason IS NOT NULL"""


def dead_letters_recovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run dead-letter routing, then recover messages rejected only for a non-standard amount or timestamp format.

    The result has the flat table's columns except ``processed_at``. Messages with a fractional amount or a timestamp
    without a time zone are not recovered, because the intended value is ambiguous.
    """
    return jobs.recover(
        spark, tables.drain_stream(spark, data_dir, ingest.route_dead_letters)
    ).drop("processed_at")


DEAD_LETTERS_RECOVERED_SQL = rf"""
    WITH letters AS (
        SELECT *, try_cast(event->>'$.loan.amount' AS DOUBLE) AS amount,
            regexp_extract(event->>'$.submitted_at', '^(.{{19}})(?:\.\d+)?(Z|[+-]\d\d(?::?\d\d)?)$', ['clock', 'zone'])
                AS part
        FROM {FLAT_ROWS_SQL} WHERE application_id IS NOT NULL AND (loan_amount IS NULL OR submitted_at IS NULL)),
    mended AS (
        SELECT * REPLACE (
            if(amount = trunc(amount), try_cast(amount AS INT), NULL) AS loan_amount,
            make_timestamp(epoch_us(try_strptime(part.clock || replace(part.zone, 'Z', '+00'), '%Y-%m-%dT%H:%M:%S%z')))
                AS submitted_at)
        FROM letters)
    SELECT {FLAT_EVENT_COLUMNS_SQL}, {ENVELOPE_COLUMNS_SQL}
    FROM mended WHERE loan_amount IS NOT NULL AND submitted_at IS NOT NULL"""


def stream_drop_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate retried and replayed loan events, returning each distinct event once.

    Duplicates have byte-identical payloads, regardless of key, partition or the time between them. Events without an
    application id are excluded.
    """
    return spark.read.parquet(tables.drain_stream(spark, data_dir, state.drop_replays))


STREAM_DROP_REPLAYS_SQL = f"""
    SELECT DISTINCT payload, application_id, decision_status, loan_amount, submitted_at
    FROM {EVENTS_SQL} WHERE application_id IS NOT NULL"""


def applications_file_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the oldest CSV file, restart the stream to ingest the remaining files, and return the cleaned table.

    Every record is written exactly once and cleaned as in ``applications_cleaned``.
    """
    lines = tables.read_archive_lines(spark, data_dir, "application_lines")
    is_oldest_file = col("file_name") == lit(lines.agg(F.min("file_name")).first()[0])
    landing_dir, checkpoint, output = allocate_scratch_paths(
        spark, "landing", "checkpoint", "cleaned"
    )
    for new_lines in (lines.filter(is_oldest_file), lines.filter(~is_oldest_file)):
        deliveries.unpack(new_lines, landing_dir, headed=True)
        ingest.ingest_application_files(spark, landing_dir, checkpoint, output)
    return spark.read.schema(
        tables.read_cleaned_applications(spark, data_dir).schema
    ).parquet(output)


APPLICATIONS_FILE_STREAM_SQL = (
    f"SELECT * FROM {cleaned_sql(DELIVERED_APPLICATIONS_SQL)}"
)


def stream_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of every application's current state, as kept by its stream.

    The last event in log order wins whole, in whatever order the events arrive. ``events_count`` includes repeated
    messages.
    """
    return datasets.read_dataset(
        spark, tables.drain_stream(spark, data_dir, state.track_current_state)
    )


STREAM_CURRENT_STATE_SQL = f"""
    SELECT application_id, customer_id, loan_amount, scoring_score, decision_status,
        coalesce(len(documents), -1)::INT AS documents_count,
        coalesce(len([item FOR item IN documents IF item.status = 'verified']), 0)::INT AS verified_count,
        msg_timestamp AS updated_at, events_count
    FROM {LAST_EVENTS_SQL}"""


def stream_dashboard_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dashboard stream and return the counts for the two loan event charts.

    The counts match ``apps_by_scoring_risk`` and ``documents_by_status`` over all messages processed so far.
    """
    return datasets.read_dataset(
        spark, tables.drain_stream(spark, data_dir, state.count_for_dashboard)
    )


STREAM_DASHBOARD_COUNTS_SQL = f"""
    SELECT 'apps_by_scoring_risk' AS chart, * FROM ({APPS_BY_SCORING_RISK_SQL}) AS chart_rows(dimension, metric)
    UNION ALL SELECT 'documents_by_status', * FROM ({DOCUMENTS_BY_STATUS_SQL})"""


def stream_hourly_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the event stream into decision counts and total requested amounts by submission hour and region.

    Every message is counted once in its submission hour, however late it arrives. Events without a submission
    timestamp are excluded.
    """
    return datasets.read_dataset(
        spark, tables.drain_stream(spark, data_dir, state.count_hourly_decisions)
    )


STREAM_HOURLY_DECISIONS_SQL = f"""
    SELECT date_trunc('hour', submitted_at) AS hour_start, region_code, count(*) AS events_count,
        count(*) FILTER (decision_status = 'approved') AS approved_count,
        count(*) FILTER (decision_status = 'rejected') AS rejected_count,
        count(*) FILTER (decision_status = 'manual_review') AS manual_review_count,
        coalesce(sum(loan_amount), 0)::BIGINT AS loan_amount_total
    FROM {EVENTS_SQL} WHERE submitted_at IS NOT NULL GROUP BY ALL"""


def stream_application_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect application bursts by sessionizing each customer's submissions with a 30-minute inactivity gap.

    Returns one row per burst with at least two distinct applications, including bursts that are still open. A gap of
    exactly 30 minutes does not end a burst.
    """
    output = tables.drain_stream(
        spark, data_dir, patterns.track_bursts, fetch_messages=None
    )
    return patterns.filter_reportable_bursts(patterns.read_results(spark, output))


STREAM_APPLICATION_BURSTS_SQL = f"""
    WITH pauses AS (
        SELECT *, submitted_at - lag(submitted_at) OVER (PARTITION BY customer_id ORDER BY submitted_at) AS pause
        FROM {EVENTS_SQL}
        WHERE customer_id IS NOT NULL AND application_id IS NOT NULL AND submitted_at IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTES)
            OVER (PARTITION BY customer_id ORDER BY submitted_at) AS burst_no
        FROM pauses)
    SELECT customer_id, min(submitted_at) AS burst_start, max(submitted_at) AS burst_end,
        count(DISTINCT application_id) AS applications_count, max(loan_amount) AS max_loan_amount
    FROM numbered GROUP BY customer_id, burst_no HAVING applications_count >= 2"""


def stream_enrich_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each loan event with aggregates from the customer's application history.

    The history covers all of the customer's rows, regardless of timestamp. For customers with no history, the counts
    are zero and the average score is null.
    """

    def enrich(messages: DataFrame, checkpoint: str, output: str) -> None:
        ingest.enrich_with_history(
            messages, tables.applications(spark, data_dir), checkpoint, output
        )

    return spark.read.parquet(tables.drain_stream(spark, data_dir, enrich)).drop(
        "batch_no"
    )


STREAM_ENRICH_HISTORY_SQL = f"""
    WITH history AS (
        SELECT customer_id, count(*) AS known, count(*) FILTER (decision_status = 'rejected') AS rejected,
            avg(credit_score) AS history_avg_score
        FROM applications GROUP BY ALL)
    SELECT topic, msg_partition, msg_offset, application_id, customer_id, scoring_score,
        coalesce(known, 0) AS history_count, coalesce(rejected, 0) AS history_rejected, history_avg_score
    FROM {EVENTS_SQL} LEFT JOIN history USING (customer_id)"""


def stream_call_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the call and loan event streams to find the first application in the 72 hours after each answered call.

    Both window bounds are inclusive, and ties are broken by the lowest application id. Unmatched calls are excluded.
    """

    def join_calls(messages: DataFrame, checkpoint: str, output: str) -> None:
        calls = datasets.stream_parquet(
            spark, tables.get_table_path(spark, data_dir, "calls"), schemas.CALL
        )
        patterns.track_conversions(calls, messages, checkpoint, output)

    return patterns.read_results(
        spark, tables.drain_stream(spark, data_dir, join_calls, fetch_messages=None)
    )


STREAM_CALL_CONVERSIONS_SQL = f"""
    SELECT call_id, campaign_type, called_at, application_id, submitted_at
    FROM {TIMED_CALLS_SQL} JOIN {EVENTS_SQL} USING (customer_id)
    WHERE call_status = 'answered' AND application_id IS NOT NULL
        AND submitted_at BETWEEN called_at AND called_at + INTERVAL 72 HOURS
    QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY submitted_at, application_id) = 1"""


def stream_review_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for applications with no decision 72 hours after entering manual review.

    Timeouts use message timestamps, not processing time. Only the first review counts. An alert is retracted if a
    late-arriving decision is timestamped within the deadline.
    """
    output = tables.drain_stream(
        spark, data_dir, patterns.track_review_timeouts, fetch_messages=None
    )
    return patterns.read_results(spark, output)


STREAM_REVIEW_TIMEOUTS_SQL = f"""
    WITH reviews AS (
        SELECT *, min(msg_timestamp) FILTER (decision_status = 'manual_review')
            OVER (PARTITION BY application_id) AS review_started
        FROM {EVENTS_SQL} WHERE application_id IS NOT NULL)
    SELECT application_id, review_started, review_started + INTERVAL 72 HOURS AS deadline,
        min(msg_timestamp) FILTER (decision_status IN ('approved', 'rejected') AND msg_timestamp >= review_started)
            AS decided_at
    FROM reviews
    GROUP BY application_id, review_started
    HAVING deadline < (SELECT max(msg_timestamp) FROM {MESSAGES_SQL}) AND coalesce(decided_at > deadline, true)"""
