"""Convert loan events between JSON messages, typed events and flattened document rows.

Everything except ``nest_events`` supports both streaming and batch DataFrames.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    current_timestamp,
    from_json,
    inline_outer,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType, StructType

from lendmill import schemas
from lendmill.functions import json_text, times
from lendmill.operators.rows import (
    with_column_evaluated_once,
    get_max_row_per_key,
    prepend_key_hash,
)

# Maps each event column to its JSON path.
EVENT_PATHS = {
    "application_id": "application_id",
    "customer_id": "customer.customer_id",
    "region_code": "customer.region",
    "loan_amount": "loan.amount",
    "loan_term_months": "loan.term_months",
    "scoring_score": "scoring.score",
    "scoring_risk_level": "scoring.risk_level",
    "documents": "documents",
    "decision_status": "decision_status",
    "submitted_at": "submitted_at",
}

# Maps message metadata columns to their names in the flat table.
ENVELOPE_COLUMN_MAP = {
    "topic": "kafka_topic",
    "msg_partition": "kafka_partition",
    "msg_offset": "kafka_offset",
    "msg_timestamp": "kafka_timestamp",
}
FLAT_POSITION_COLUMNS = tuple(
    ENVELOPE_COLUMN_MAP[name] for name in schemas.LOG_POSITION
)

_DOCUMENT_COLUMNS = ("document_type", "document_status", "documents_count")
FLAT_EVENT_COLUMNS = tuple(
    column
    for name in EVENT_PATHS
    for column in (_DOCUMENT_COLUMNS if name == "documents" else (name,))
)

_CORRUPT_RECORD_COLUMN = "_damaged"
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowNonNumericNumbers": "false",
}


class AddedField(NamedTuple):
    """An event field that is not in the declared schema: its column name, dotted JSON path and Spark SQL type."""

    name: str
    path: str
    kind: str


def decode(
    messages: DataFrame,
    fields: Sequence[str] = tuple(EVENT_PATHS),
    time_format: str | None = None,
    added: Sequence[AddedField] = (),
) -> DataFrame:
    """Add ``payload``, ``is_event``, ``is_object``, the event ``fields`` and any ``added`` fields to each message.

    Null or blank values are not events. A missing field or type mismatch nulls only that field; if the value is
    not a JSON object, all fields are null. Unused top-level fields are skipped during parsing. ``time_format``
    (see ``times.parse_formatted_time``) overrides the default format of ``submitted_at``.
    """
    root_names = {EVENT_PATHS[name].partition(".")[0] for name in fields}
    schema = StructType(
        [field for field in schemas.LOAN_EVENT if field.name in root_names]
    ).add(_CORRUPT_RECORD_COLUMN, "string")
    paths = {name: EVENT_PATHS[name] for name in fields}
    for name, path, ddl_type in added:
        schema, paths[name] = (
            _add_nested_field(schema, path, DataType.fromDDL(ddl_type)),
            path,
        )
    text = col("msg_value").cast("string")
    parsed = col("_parsed")
    corrupt_record = col(f"_parsed.{_CORRUPT_RECORD_COLUMN}")
    # The parser flags both type mismatches and malformed JSON as corrupt records and returns partial results.
    # Only those few records are parsed again to distinguish the two cases.
    is_object = parsed.isNotNull() & (
        corrupt_record.isNull() | json_text.is_json_object(corrupt_record)
    )
    decoded = with_column_evaluated_once(
        messages, "_parsed", from_json(text, schema, _JSON_OPTIONS)
    )
    decoded = with_column_evaluated_once(decoded, "is_object", is_object)
    values = {
        name: when(col("is_object"), col(f"_parsed.{path}"))
        for name, path in paths.items()
    }
    if (raw_time := values.get("submitted_at")) is not None:
        timestamp = (
            times.parse_formatted_time(raw_time, time_format)
            if time_format
            else times.parse_iso_time(raw_time)
        )
        values["submitted_at"] = timestamp
    return decoded.withColumns(
        {"payload": payload_text(), "is_event": parsed.isNotNull(), **values}
    ).drop("_parsed")


def parse(
    messages: DataFrame,
    fields: Sequence[str] = tuple(EVENT_PATHS),
    time_format: str | None = None,
    added: Sequence[AddedField] = (),
) -> DataFrame:
    """Return one row per event, with its log position and the fields extracted by ``decode``."""
    decoded = decode(messages, fields, time_format, added)
    return decoded.filter("is_event").select(
        *schemas.LOG_ORDER, *fields, *(field.name for field in added)
    )


def explode_documents(events: DataFrame) -> DataFrame:
    """Explode ``documents`` into one row per document. Events without any get one row with null document fields."""
    return events.select(
        *(name for name in events.columns if name != "documents"),
        inline_outer("documents").alias("document_type", "document_status"),
        documents_count(col("documents")).alias("documents_count"),
    )


def flatten(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten parsed events into the 17-column flat table, including a processing timestamp, plus any ``extra_cols``."""
    return (
        explode_documents(events)
        .withColumnsRenamed(ENVELOPE_COLUMN_MAP)
        .select(
            *FLAT_EVENT_COLUMNS,
            *ENVELOPE_COLUMN_MAP.values(),
            current_timestamp().alias("processed_at"),
            *extra_cols,
        )
    )


def flatten_messages(
    messages: DataFrame,
    time_format: str | None = None,
    added: Sequence[AddedField] = (),
) -> DataFrame:
    """Parse a message log and convert it to the flat table."""
    return flatten(
        parse(messages, time_format=time_format, added=added),
        *(field.name for field in added),
    )


def select_envelopes(messages: DataFrame) -> DataFrame:
    """Select each message's log position, timestamp and ``payload``, using the flat table's column names."""
    return messages.select(
        *ENVELOPE_COLUMN_MAP, payload_text().alias("payload")
    ).withColumnsRenamed(ENVELOPE_COLUMN_MAP)


def get_latest_events(events: DataFrame, **aggregates: Column) -> DataFrame:
    """Return each application's latest event in log order, plus ``aggregates`` over all its events."""
    keyed_events = events.filter(col("application_id").isNotNull())
    return get_max_row_per_key(
        keyed_events, ["application_id"], schemas.LOG_ORDER, **aggregates
    )


def payload_text() -> Column:
    """Return the message value as a string, replacing invalid UTF-8 with U+FFFD so that any tool can read it."""
    return make_valid_utf8(col("msg_value").cast("string"))


def documents_count(documents: Column) -> Column:
    """Return the size of the ``documents`` array, or -1 if it is null."""
    return coalesce(array_size(documents), lit(-1))


def count_documents_with_status(documents: Column, status: str) -> Column:
    """Return the number of documents with the given ``status``, or 0 if the array is null."""
    statuses = documents["status"]
    return zeroifnull(array_size(statuses) - array_size(array_remove(statuses, status)))


def nest_events(flat_df: DataFrame) -> DataFrame:
    """Rebuild one compact JSON ``payload`` per message from flattened rows with a non-null application ID.

    Documents are sorted by type and status because flattening does not preserve their order. Each group is
    a single message, so its size is bounded by the log's maximum message size.
    """
    event_cols = [
        name
        for name in FLAT_EVENT_COLUMNS
        if name not in ("document_type", "document_status")
    ]
    document = struct(
        col("document_type").alias("type"), col("document_status").alias("status")
    )
    events = (
        flat_df.filter(col("application_id").isNotNull())
        .groupBy(*prepend_key_hash(*FLAT_POSITION_COLUMNS), *event_cols)
        .agg(
            sort_array(collect_list(when(col("documents_count") > 0, document))).alias(
                "documents"
            )
        )
        .withColumn("submitted_at", times.format_iso_time(col("submitted_at")))
    )
    payload = to_json(
        _build_nested_struct(schemas.LOAN_EVENT), {"ignoreNullFields": "false"}
    )
    return events.select(*FLAT_POSITION_COLUMNS, payload.alias("payload"))


def _add_nested_field(schema: StructType, path: str, data_type: DataType) -> StructType:
    name, _, subpath = path.partition(".")
    declared_type = schema[name].dataType if name in schema.names else None
    if declared_type is not None and not (
        isinstance(declared_type, StructType) if subpath else declared_type == data_type
    ):
        raise ValueError(
            f"The member {name} of events is declared as {declared_type.simpleString()}"
        )
    if subpath:
        data_type = _add_nested_field(declared_type or StructType(), subpath, data_type)
    return StructType([field for field in schema if field.name != name]).add(
        name, data_type
    )


def _build_nested_struct(schema: StructType, prefix: str = "") -> Column:
    column_by_path = {path: name for name, path in EVENT_PATHS.items()}
    struct_fields = []
    for field in schema:
        path = prefix + field.name
        value = (
            col(column_by_path[path])
            if path in column_by_path
            else _build_nested_struct(field.dataType, f"{path}.")
        )
        struct_fields.append(value.alias(field.name))
    return struct(*struct_fields)
