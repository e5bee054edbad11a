"""Loan events: validating and publishing files, flattening the log, and rewriting the flat table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, floor

from lendmill import schemas
from lendmill.functions import times
from lendmill.functions.identifiers import sequence_id
from lendmill.jobs import events as jobs
from lendmill.operators import event_lines, events
from lendmill.plans import tables
from lendmill.plans.sql_views import (
    CHECKED_LINES_SQL,
    ENVELOPE_COLUMNS_SQL,
    EVENTS_SQL,
    FLAT_EVENT_COLUMNS_SQL,
    FLAT_ROWS_SQL,
    MESSAGES_SQL,
    PUBLISHABLE_LINES_SQL,
    flat_rows_sql,
    half_up_sql,
)
from lendmill.scratch import create_scratch_folder, allocate_scratch_paths
from lendmill.sources import datasets
from lendmill.sources.message_log import (
    StoredLog,
    lookup_partition_offset,
    offsets_for_timestamp,
)
from lendmill.streaming.ingest import flatten_events

UPGRADE_ON = date(2025, 6, 1)
NEW_FIELDS = (
    events.AddedField("loan_currency", "loan.currency", "string"),
    events.AddedField("schema_version", "schema_version", "int"),
)


def loan_events_flatten_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire log into a table with one row per document, and return it without ``processed_at``.

    An event without documents produces one row, a malformed event produces a row of nulls, and null or blank values
    are dropped. Late and duplicate messages are kept.
    """
    checkpoint_path, output_path = allocate_scratch_paths(spark, "checkpoint", "flat")
    jobs.flatten(tables.open_message_log(spark, data_dir), checkpoint_path, output_path)
    return datasets.read_dataset(spark, output_path).drop("processed_at")


LOAN_EVENTS_FLATTEN_JOB_SQL = (
    f"SELECT {FLAT_EVENT_COLUMNS_SQL}, {ENVELOPE_COLUMNS_SQL} FROM {FLAT_ROWS_SQL}"
)


def loan_events_schema_upgrade_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log up to ``UPGRADE_ON``, add ``NEW_FIELDS`` to the table schema, and stream the rest.

    Returns the table without ``processed_at``. ``backfilled`` flags rows from the first run that had a new field
    populated.
    """
    messages = tables.messages(spark, data_dir)
    is_before_upgrade = col("msg_offset") < lookup_partition_offset(
        offsets_for_timestamp(messages, times.utc_midnight(UPGRADE_ON))
    )
    log_path, checkpoint_path, output_path = allocate_scratch_paths(
        spark, "log", "checkpoint", "flat"
    )
    log = StoredLog(spark, log_path)
    log.append(messages.filter(is_before_upgrade))
    jobs.flatten(log, checkpoint_path, output_path)
    log.append(messages.filter(~is_before_upgrade))
    return jobs.upgrade(spark, log, checkpoint_path, output_path, NEW_FIELDS).drop(
        "processed_at"
    )


LOAN_EVENTS_SCHEMA_UPGRADE_JOB_SQL = f"""
    WITH starts AS (
        SELECT topic, msg_partition, min(msg_offset) AS first_later
        FROM {MESSAGES_SQL} WHERE msg_timestamp >= '{UPGRADE_ON}' GROUP BY ALL)
    SELECT {FLAT_EVENT_COLUMNS_SQL}, {ENVELOPE_COLUMNS_SQL}, event->>'$.loan.currency' AS loan_currency,
        CASE WHEN json_type(event, '$.schema_version') LIKE '%INT' THEN try_cast(event->>'$.schema_version' AS INT) END
            AS schema_version,
        coalesce(msg_offset < first_later, true) AND (loan_currency IS NOT NULL OR schema_version IS NOT NULL)
            AS backfilled
    FROM {FLAT_ROWS_SQL} LEFT JOIN starts USING (topic, msg_partition)"""


def flat_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the log, then verify per partition that the output table contains each event exactly once.

    If the table matches the log, all three discrepancy counts are zero and ``replay_from`` is null.
    """
    return jobs.audit(
        spark,
        tables.open_message_log(spark, data_dir),
        tables.drain_stream(spark, data_dir, flatten_events),
    )


FLAT_TABLE_AUDIT_SQL = f"""
    SELECT topic, msg_partition, count(*) AS events_count, 0::BIGINT AS missing_count, 0::BIGINT AS miscounted_count,
        0::BIGINT AS unlogged_count, NULL::BIGINT AS replay_from
    FROM {EVENTS_SQL} GROUP BY topic, msg_partition"""


def loan_events_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid event files to a new log and return a per-file report.

    A file with any invalid line is rejected in full and reported with its first invalid line. For all other files,
    each non-empty line is published unchanged, keyed by application ID.
    """
    log = StoredLog(spark, create_scratch_folder(spark, "log"))
    return jobs.publish(
        spark, tables.get_table_path(spark, data_dir, "loan_event_lines"), log
    )


LOAN_EVENTS_PUBLISH_JOB_SQL = f"""
    SELECT file_name, if(first_invalid_line IS NULL, 'published', 'refused') AS status, first_invalid_line,
        count(*) FILTER (sent) AS events_count,
        count(message_key) FILTER (sent) AS keyed_count,
        sum(if(sent, strlen(line_text), 0))::BIGINT AS payload_bytes,
        {half_up_sql("payload_bytes", "1048576")} AS payload_mib
    FROM (
        SELECT *, min(line_no) FILTER (reason IS NOT NULL) OVER (PARTITION BY file_name) AS first_invalid_line,
            first_invalid_line IS NULL AND line_text != '' AS sent
        FROM {CHECKED_LINES_SQL})
    GROUP BY file_name, first_invalid_line"""


def loan_events_publish_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt publishing of the event files, resume it, and return totals for what was written to the log.

    The single output row matches that of an uninterrupted run: duplicate lines are kept, and rejected files are not
    published in either run.
    """
    input_path = tables.get_table_path(spark, data_dir, "loan_event_lines")
    log = StoredLog(spark, create_scratch_folder(spark, "log"))
    (midpoint_line_no,) = (
        tables.read_archive_lines(spark, data_dir, "loan_event_lines")
        .agg(floor(avg("line_no")))
        .first()
    )
    jobs.publish(spark, input_path, log, last_line=midpoint_line_no)
    return event_lines.summarise_publication_from_log(
        jobs.publish(spark, input_path, log, resume=True), log.read()
    )


LOAN_EVENTS_PUBLISH_TOTALS_SQL = f"""
    SELECT *, {half_up_sql("payload_bytes", "1048576")} AS payload_mib
    FROM (
        SELECT count(*) - count(first_invalid_line) AS files_published, count(first_invalid_line) AS files_refused,
            coalesce(sum(COLUMNS(['events_count', 'keyed_count', 'payload_bytes'])), 0)::BIGINT
        FROM ({LOAN_EVENTS_PUBLISH_JOB_SQL}))"""


def loan_events_file_to_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the event files to a log, stream the log into the flat table, and return the event columns.

    Files are validated as in ``loan_events_publish_job``, and events are flattened as in ``loan_events_flatten_job``.
    """
    input_path = tables.get_table_path(spark, data_dir, "loan_event_lines")
    log_path, checkpoint_path, output_path = allocate_scratch_paths(
        spark, "log", "checkpoint", "flat"
    )
    jobs.files_to_table(spark, input_path, log_path, checkpoint_path, output_path)
    return datasets.read_dataset(spark, output_path).select(*events.FLAT_EVENT_COLUMNS)


_PUBLISHED_LINES_SQL = f"""(
    SELECT payload FROM {CHECKED_LINES_SQL} QUALIFY count(reason) OVER (PARTITION BY file_name) = 0)"""
LOAN_EVENTS_FILE_TO_TABLE_JOB_SQL = (
    f"SELECT {FLAT_EVENT_COLUMNS_SQL} FROM {flat_rows_sql(_PUBLISHED_LINES_SQL)}"
)


def loan_events_publish_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the valid lines that are missing from the log, and return the published lines.

    Payloads are compared byte for byte, so an event that differs only in whitespace is published. Identical lines
    are deduplicated, keeping the first. Invalid lines are skipped without rejecting their file.
    """
    log = StoredLog(
        spark,
        create_scratch_folder(spark, "log"),
        archive=tables.get_table_path(spark, data_dir, "loan_messages"),
    )
    return jobs.publish_missing(
        spark, tables.get_table_path(spark, data_dir, "loan_event_lines"), log
    ).sent


LOAN_EVENTS_PUBLISH_MISSING_SQL = f"""
    SELECT file_name, line_no, message_key, payload
    FROM {PUBLISHABLE_LINES_SQL} ANTI JOIN loan_messages ON encode(payload) = msg_value
    QUALIFY row_number() OVER (PARTITION BY payload ORDER BY file_name, line_no) = 1"""


def json_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid event file lines that would block publishing, with the failure reason.

    The reason is ``not_json``, ``not_object`` or ``id_not_text``. Empty lines are ignored, but whitespace-only lines
    are invalid.
    """
    lines = tables.read_archive_lines(spark, data_dir, "loan_event_lines", spread=True)
    return event_lines.filter_invalid(event_lines.check(lines))


JSON_VALIDATE_SQL = f"SELECT file_name, line_no, line_text, reason FROM {CHECKED_LINES_SQL} WHERE reason IS NOT NULL"


def loan_events_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flattened rows in three appends, compact them into monthly partitions and summarise each month.

    Rows are partitioned by submission month, and those with a null month share one partition. All counts are
    computed from the compacted table.
    """
    return jobs.compact(
        spark,
        tables.stage_flat_rows(spark, data_dir),
        create_scratch_folder(spark, "compacted"),
    )


# Compaction summary excluding ``files_count``, which depends on the target file size.
FLAT_ROWS_BY_MONTH_SQL = f"""
    SELECT strftime(submitted_at, '%Y-%m') AS submitted_month, count(*) AS rows_count,
        count(DISTINCT (topic, msg_partition, msg_offset)) AS messages_count,
        count(DISTINCT application_id) AS applications_count,
        count(*) FILTER (document_status = 'verified') AS verified_count
    FROM {FLAT_ROWS_SQL} GROUP BY ALL"""


def nest_loan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild nested events from the flattened rows, export them as JSON Lines and return them with log positions.

    Produces one payload per message that has an application ID. Null fields are included, timestamps are in UTC,
    and documents are sorted by type and status.
    """
    return jobs.export_nested(
        tables.read_flat_rows(spark, data_dir), create_scratch_folder(spark, "nested")
    )


NEST_LOAN_EVENTS_SQL = f"""
    SELECT topic AS kafka_topic, msg_partition AS kafka_partition, msg_offset AS kafka_offset, to_json({{
        'application_id': application_id,
        'customer': {{'customer_id': customer_id, 'region': region_code}},
        'loan': {{'amount': loan_amount, 'term_months': loan_term_months}},
        'scoring': {{'score': scoring_score, 'risk_level': scoring_risk_level}},
        'documents': [
            entry.document FOR entry IN list_sort([
                {{'rank': (item.type IS NOT NULL, item.type, item.status IS NOT NULL, item.status), 'document': item}}
                FOR item IN coalesce(documents, [])])],
        'decision_status': decision_status,
        'submitted_at': strftime(submitted_at, '%Y-%m-%dT%H:%M:%SZ')
    }})::VARCHAR AS payload
    FROM {EVENTS_SQL}
    WHERE application_id IS NOT NULL"""


def format_ids_and_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each message's offset as a loan ID, and its timestamp in the CSV and event (ISO 8601) formats.

    IDs are zero-padded to nine digits and never truncated. Fractional seconds are dropped.
    """
    return tables.messages(spark, data_dir).select(
        *schemas.LOG_POSITION,
        sequence_id("loan_", col("msg_offset")).alias("sequence_id"),
        times.format_plain_time(col("msg_timestamp")).alias("batch_time"),
        times.format_iso_time(col("msg_timestamp")).alias("iso_time"),
    )


FORMAT_IDS_AND_TIMES_SQL = f"""
    SELECT topic, msg_partition, msg_offset,
        CASE WHEN msg_offset >= 0 THEN printf('loan_%09d', msg_offset) END AS sequence_id,
        strftime(msg_timestamp, '%Y-%m-%d %H:%M:%S') AS batch_time,
        strftime(msg_timestamp, '%Y-%m-%dT%H:%M:%SZ') AS iso_time
    FROM {MESSAGES_SQL}"""
