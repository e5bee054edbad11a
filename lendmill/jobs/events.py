"""Loan event jobs: publishing files, flattening the message log and maintaining the flat table."""

import json
import logging
import math
from collections.abc import Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    from_json,
    lit,
    pmod,
    when,
)

from lendmill import schemas, storage
from lendmill.functions import times
from lendmill.operators import audits, event_lines, events, offsets, repairs
from lendmill.operators.skew import look_up
from lendmill.scratch import materialize
from lendmill.session import with_defaults
from lendmill.sources import datasets, deliveries
from lendmill.sources.flat_table import Layout
from lendmill.sources.message_log import (
    DEFAULT_BATCH_MESSAGES,
    DEFAULT_TOPIC,
    MessageLog,
    Offsets,
    StoredLog,
)
from lendmill.streaming import ingest, runner

COMPACTED = "loan_events_by_month"
NESTED = "loan_events_nested"
RECOVERED = "recovered"
MONTH = "submitted_month"

# Without a spare concurrent writer, Spark buffers and sorts each task's rows by output partition before writing.
_UNSORTED_WRITE = {"spark.sql.maxConcurrentOutputFileWriters": "2"}

_log = logging.getLogger(__name__)


class ResumeResult(NamedTuple):
    """The lines sent by a resumed publish, and the invalid lines skipped with their rejection reasons."""

    sent: DataFrame
    skipped: DataFrame


def read_checked_lines(spark: SparkSession, input_path: str) -> DataFrame:
    """Validate JSON Lines files once and materialize the results; see ``event_lines.check``."""
    return deliveries.materialize_lines(spark, input_path, event_lines.check)


def publish(
    spark: SparkSession,
    input_path: str,
    message_log: MessageLog,
    resume: bool = False,
    last_line: int | None = None,
) -> DataFrame:
    """Publish files that contain only valid lines, and return a per-file report covering the entire input.

    All lines are validated and materialized before sending, so the published data is exactly what was validated.
    ``last_line`` stops each file after that line number, for testing consumers on a sample. ``resume`` skips
    lines already published to a ``StoredLog`` from the same file and position.
    """
    if resume and not isinstance(message_log, StoredLog):
        raise ValueError(
            "Only a stored log knows which line each message came from, so only there can one resume"
        )
    validated_df = read_checked_lines(spark, input_path)
    report_df = materialize(event_lines.build_file_report(validated_df), "report")
    rejected_files_df = report_df.filter(col("status") == "refused")
    lines_df = look_up(
        event_lines.filter_publishable(validated_df),
        rejected_files_df,
        ["file_name"],
        "left_anti",
    )
    if last_line is not None:
        lines_df = lines_df.filter(col("line_no") <= last_line)
    if resume and storage.has_content(spark, message_log.path):
        # The range filter uses Parquet min/max statistics to skip segments from other deliveries.
        in_file_range = col("file_name").between(
            *map(lit, report_df.agg(F.min("file_name"), F.max("file_name")).first())
        )
        lines_df = materialize(
            event_lines.find_unsent_lines(
                lines_df, message_log.read_with_origins().filter(in_file_range)
            ),
            "unsent",
        )
    message_log.publish(lines_df)
    summary = event_lines.summarise_publication(report_df).first()
    if summary.files_refused:
        _log.warning("Refused %d files for invalid lines", summary.files_refused)
    if last_line is None:
        _log.info("%s", format_publish_summary(message_log, summary))
    return report_df


def format_publish_summary(message_log: MessageLog, summary: Row) -> str:
    """Format the publish summary message from a row with ``events_count`` and ``payload_mib``."""
    return f"Published {summary.events_count} events, {summary.payload_mib:.2f} MiB, to {message_log.topic or DEFAULT_TOPIC}"


def publish_missing(
    spark: SparkSession, input_path: str, message_log: MessageLog
) -> ResumeResult:
    """Publish valid lines whose payload bytes are not yet in the log, making reruns idempotent."""
    validated_df = read_checked_lines(spark, input_path)
    missing_df = materialize(
        event_lines.find_missing_from_log(
            event_lines.filter_publishable(validated_df), message_log.read()
        ),
        "missing",
    )
    message_log.publish(missing_df)
    invalid_df = event_lines.filter_invalid(validated_df)
    if invalid_count := invalid_df.count():
        _log.warning("Skipped %d invalid lines", invalid_count)
    return ResumeResult(missing_df, invalid_df)


def flatten(
    message_log: MessageLog,
    checkpoint_path: str,
    output_path: str,
    starting_offsets: str | Offsets = "earliest",
    max_messages: int | None = DEFAULT_BATCH_MESSAGES,
    time_format: str | None = None,
) -> None:
    """Flatten and append all messages received since the last checkpoint, then exit."""
    messages = message_log.stream(checkpoint_path, starting_offsets, max_messages)
    ingest.flatten_events(
        messages, checkpoint_path, output_path, max_messages, time_format
    )


def upgrade(
    spark: SparkSession,
    message_log: MessageLog,
    checkpoint_path: str,
    output_path: str,
    fields: Sequence[events.AddedField],
    max_messages: int | None = DEFAULT_BATCH_MESSAGES,
    time_format: str | None = None,
) -> DataFrame:
    """Add event fields to the table written by ``flatten``, resume streaming, and return the table.

    Existing rows are backfilled from their source messages, or with nulls if those are no longer in the log.
    The backfill writes a copy and then switches to it, so an interruption never leaves a partially upgraded table.
    """
    layout = Layout.of(spark, output_path)
    if new_fields := [field for field in fields if field not in layout.fields]:
        _backfill(spark, message_log, output_path, layout, new_fields).adopt(
            spark, output_path
        )
    flatten(
        message_log,
        checkpoint_path,
        output_path,
        max_messages=max_messages,
        time_format=time_format,
    )
    return datasets.read_dataset(spark, output_path)


def files_to_table(
    spark: SparkSession,
    input_path: str,
    log_path: str,
    checkpoint_path: str,
    output_path: str,
    max_messages: int | None = DEFAULT_BATCH_MESSAGES,
) -> DataFrame:
    """Publish files to a ``StoredLog``, stream the log into the flat table and return the per-file report.

    Reruns, including after an interruption, publish and write only the missing records.
    """
    message_log = StoredLog(spark, log_path)
    report_df = publish(spark, input_path, message_log, resume=True)
    flatten(message_log, checkpoint_path, output_path, max_messages=max_messages)
    return report_df


def audit(spark: SparkSession, message_log: MessageLog, table_path: str) -> DataFrame:
    """Check that the flat table contains each event in the log exactly once; see ``audits.audit_flat_table``."""
    return materialize(
        audits.audit_flat_table(
            message_log.read(), datasets.read_dataset(spark, table_path)
        ),
        "audit",
    )


def find_offset_gaps(spark: SparkSession, output_path: str) -> DataFrame:
    """Return the offset ranges missing from the output of ``ingest.flatten_with_receipts``."""
    if not storage.exists(spark, storage.join_path(output_path, ingest.RECEIPTS)):
        raise FileNotFoundError(f"There are no receipts below {output_path}")
    return offsets.holes(ingest.read_receipts(spark, output_path))


def recover(spark: SparkSession, output_path: str) -> DataFrame:
    """Recover dead letters written by ``ingest.route_dead_letters``, then overwrite and return ``recovered``.

    The dataset has the same schema as ``flat`` and is stored alongside it, so the stream's tables are not modified.
    """
    dead_letters_df = ingest.read_dead_letters(spark, output_path)
    return datasets.write_parquet(
        repairs.recover_dead_letters(dead_letters_df), output_path, RECOVERED
    )


def compact(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    target_file_mib: float = 128,
) -> DataFrame:
    """Compact a flat table into monthly partitions under ``output_path``, and return a summary.

    Each month is repartitioned into one task per output file, so large months are written in parallel and
    small months produce a single file. Each task handles only one month and streams its rows directly to its file.
    Raises if the row counts differ before and after compaction.
    """
    if target_file_mib <= 0:
        raise ValueError(
            f"The target file size must be positive, not {target_file_mib}"
        )
    storage.require_disjoint_paths(
        spark, source_path, storage.join_path(output_path, COMPACTED)
    )
    flat_df = datasets.read_dataset(spark, source_path)
    with_month_df = flat_df.withColumn(
        MONTH, times.month_label(times.utc_date(col("submitted_at")))
    )
    file_size = when(
        col("_metadata.row_index") == 0, col("_metadata.file_size")
    ).otherwise(0)
    month_stats = (
        with_month_df.groupBy(MONTH).agg(count("*"), F.sum(file_size)).collect()
    )
    counts_before = {month: row_count for month, row_count, _ in month_stats}
    rows_per_byte = sum(counts_before.values()) / max(
        1, sum(size for _, _, size in month_stats)
    )
    rows_per_file = max(1, int(target_file_mib * storage.MEBIBYTE * rows_per_byte))

    repartitioned_df = _repartition_by_output_file(
        with_month_df, counts_before, rows_per_file
    )
    with with_defaults(spark, _UNSORTED_WRITE):
        compacted_df = datasets.write_parquet(
            repartitioned_df, output_path, COMPACTED, [MONTH]
        )
    summary_df = materialize(_summarize_by_month(compacted_df), "months")
    counts_after = dict(summary_df.select(MONTH, "rows_count").collect())
    if counts_after != counts_before:
        raise RuntimeError(
            f"Compaction changed the rows per month from {counts_before} to {counts_after}"
        )
    return summary_df


def export_nested(flat_df: DataFrame, output_path: str) -> DataFrame:
    """Export a flat table as nested JSON Lines under ``output_path``, and return the payload for each message."""
    nested_df = materialize(events.nest_events(flat_df), "nested")
    datasets.write_json_lines(nested_df, output_path, NESTED)
    return nested_df


def _backfill(
    spark: SparkSession,
    message_log: MessageLog,
    table_path: str,
    layout: Layout,
    fields: Sequence[events.AddedField],
) -> Layout:
    """Copy committed batches with the new fields backfilled. An incomplete batch is left for the stream to replay."""
    data_path = layout.path(table_path)
    next_batch = layout.next_batch
    while runner.holds_batch(spark, data_path, next_batch):
        next_batch += 1
    if not next_batch:
        raise FileNotFoundError(f"There is no flat table at {table_path}")
    existing_df = (
        spark.read.parquet(data_path)
        .filter(col(datasets.BATCH) < next_batch)
        .drop(datasets.BATCH)
    )
    new_cols = [field.name for field in fields]
    existing_cols = existing_df.drop(ingest.BACKFILLED).columns
    normalized_cols = [
        name.lower()
        for name in (*existing_cols, *new_cols, ingest.BACKFILLED, datasets.BATCH)
    ]
    if len(set(normalized_cols)) < len(normalized_cols):
        raise ValueError(
            f"The new columns {new_cols} repeat a name, or one of the table's"
        )

    parsed_df = events.parse(message_log.read(), fields=(), added=fields).dropna(
        "all", subset=new_cols
    )
    lookup_df = parsed_df.select(*schemas.LOG_POSITION, *new_cols, lit(True)).toDF(
        *events.FLAT_POSITION_COLUMNS, *new_cols, "_found"
    )
    is_backfilled = coalesce(
        "_found", col(ingest.BACKFILLED) if layout.fields else lit(False)
    )
    upgraded_df = existing_df.join(
        lookup_df, list(events.FLAT_POSITION_COLUMNS), "left"
    ).withColumn(ingest.BACKFILLED, is_backfilled)
    new_layout = Layout(
        layout.number + 1,
        storage.join_path("_upgraded", uuid4().hex),
        next_batch,
        (*layout.fields, *fields),
    )
    runner.write_batch(
        upgraded_df.select(*existing_cols, *new_cols, ingest.BACKFILLED),
        new_layout.path(table_path),
        0,
    )
    return new_layout


def _repartition_by_output_file(
    df: DataFrame, rows_per_month: dict[str | None, int], rows_per_file: int
) -> DataFrame:
    partition_ranges, num_partitions = {}, 0
    for month, row_count in rows_per_month.items():
        num_files = math.ceil(row_count / rows_per_file)
        partition_ranges[month or ""] = {"first": num_partitions, "files": num_files}
        num_partitions += num_files
    range_map = from_json(
        lit(json.dumps(partition_ranges)), "map<string, struct<first: int, files: int>>"
    )
    partition_range = range_map[coalesce(MONTH, lit(""))]
    return df.repartitionById(
        max(num_partitions, 1),
        partition_range["first"]
        + pmod(F.hash(*events.FLAT_POSITION_COLUMNS), partition_range["files"]),
    )


def _summarize_by_month(compacted_df: DataFrame) -> DataFrame:
    # A message's rows are colocated in one file, so pre-aggregating by message is cheap and reduces downstream data.
    message_stats_df = compacted_df.groupBy(
        MONTH, *events.FLAT_POSITION_COLUMNS, "application_id"
    ).agg(
        count("*").alias("rows"),
        count_if(col("document_status") == "verified").alias("verified"),
        count_if(col("_metadata.row_index") == 0).alias("files"),
    )
    return message_stats_df.groupBy(MONTH).agg(
        F.sum("rows").alias("rows_count"),
        count("*").alias("messages_count"),
        count_distinct("application_id").alias("applications_count"),
        F.sum("verified").alias("verified_count"),
        F.sum("files").alias("files_count"),
    )
