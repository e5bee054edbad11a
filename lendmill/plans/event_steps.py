"""Individual steps from raw file line to flattened row, for tracing an event through the pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendmill import schemas
from lendmill.operators import event_lines, events
from lendmill.plans import tables
from lendmill.plans.sql_views import (
    ENVELOPE_COLUMNS_SQL,
    EVENTS_SQL,
    FLAT_EVENT_COLUMNS_SQL,
    FLAT_ROWS_SQL,
    MESSAGES_SQL,
    PUBLISHABLE_LINES_SQL,
    half_up_sql,
)

_POSITION_SQL = ", ".join(schemas.LOG_POSITION)
_SCALAR_FIELDS = tuple(
    name for name in events.EVENT_PATHS if name not in ("documents", "submitted_at")
)


def _read_publishable_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_lines.filter_publishable(
        event_lines.check(
            tables.read_archive_lines(spark, data_dir, "loan_event_lines", spread=True)
        )
    )


def _read_event_fields(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return events.parse(tables.messages(spark, data_dir, spread=True), fields).drop(
        "msg_timestamp"
    )


def skip_empty_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event file lines to be validated. Only zero-length lines are skipped."""
    return event_lines.drop_empty_lines(
        tables.read_archive_lines(spark, data_dir, "loan_event_lines")
    )


SKIP_EMPTY_LINES_SQL = "SELECT * FROM loan_event_lines WHERE line_text != ''"


def message_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message key for each valid line: its top-level application ID, if present."""
    return _read_publishable_lines(spark, data_dir).drop("payload")


MESSAGE_KEY_SQL = f"SELECT file_name, line_no, message_key FROM {PUBLISHABLE_LINES_SQL}"


def payload_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total payload size of the valid lines to be published."""
    return event_lines.compute_payload_totals(_read_publishable_lines(spark, data_dir))


PAYLOAD_STATS_SQL = f"""
    SELECT count(*) AS events_count, coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
        {half_up_sql("payload_bytes", "1048576")} AS payload_mib
    FROM {PUBLISHABLE_LINES_SQL}"""


def envelope_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each message's log position and timestamp using the flat table's names, and its value as a string."""
    return events.select_envelopes(tables.messages(spark, data_dir))


ENVELOPE_PROJECT_SQL = f"SELECT {ENVELOPE_COLUMNS_SQL}, payload FROM {MESSAGES_SQL}"


def parse_event_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message and flag whether it contains an event and whether that event is a JSON object."""
    decoded = events.decode(tables.messages(spark, data_dir, spread=True))
    return decoded.select(
        *schemas.LOG_POSITION, "is_event", "is_object", "application_id"
    )


PARSE_EVENT_JSON_SQL = f"""
    SELECT {_POSITION_SQL}, payload IS NOT NULL AS is_event, event IS NOT NULL AS is_object, application_id
    FROM loan_messages LEFT JOIN {EVENTS_SQL} USING ({_POSITION_SQL})"""


def drop_null_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop messages with null or blank values. Malformed messages are kept and still produce a flattened row."""
    return _read_event_fields(spark, data_dir, "application_id")


DROP_NULL_EVENTS_SQL = f"SELECT {_POSITION_SQL}, application_id FROM {EVENTS_SQL}"


def struct_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each event's customer, loan, scoring and decision fields into top-level columns."""
    return _read_event_fields(spark, data_dir, *_SCALAR_FIELDS)


STRUCT_FLATTEN_SQL = (
    f"SELECT {_POSITION_SQL}, {', '.join(_SCALAR_FIELDS)} FROM {EVENTS_SQL}"
)


def parse_iso_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each event's submission time into a timestamp, applying its time zone offset."""
    return _read_event_fields(spark, data_dir, "submitted_at")


PARSE_ISO_TIME_SQL = f"SELECT {_POSITION_SQL}, submitted_at FROM {EVENTS_SQL}"


def documents_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each event's documents array, or -1 if the array is null."""
    count_col = events.documents_count(col("documents")).alias("documents_count")
    return _read_event_fields(spark, data_dir, "documents").select(
        *schemas.LOG_POSITION, count_col
    )


DOCUMENTS_COUNT_SQL = f"SELECT {_POSITION_SQL}, coalesce(len(documents), -1)::INT AS documents_count FROM {EVENTS_SQL}"


def explode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each event into one row per document, or one row with null document fields if it has none."""
    return events.explode_documents(_read_event_fields(spark, data_dir, "documents"))


EXPLODE_DOCUMENTS_SQL = f"SELECT {_POSITION_SQL}, document_type, document_status, documents_count FROM {FLAT_ROWS_SQL}"


def loan_events_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the entire log in batch mode and return the rows without ``processed_at``."""
    return tables.read_flat_rows(spark, data_dir).drop("processed_at")


LOAN_EVENTS_FLAT_SQL = (
    f"SELECT {FLAT_EVENT_COLUMNS_SQL}, {ENVELOPE_COLUMNS_SQL} FROM {FLAT_ROWS_SQL}"
)


def processed_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log position, message timestamp and processing timestamp of each flattened row."""
    return tables.read_flat_rows(spark, data_dir).select(
        *events.ENVELOPE_COLUMN_MAP.values(), "processed_at"
    )
