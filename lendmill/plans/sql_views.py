"""DuckDB SQL for the table views shared by multiple queries."""

from pyspark.sql.types import StructType

from lendmill import schemas
from lendmill.operators import events


def valid_time_sql(expr: str) -> str:
    """Build SQL that parses a ``yyyy-MM-dd HH:mm:ss`` string as a timestamp, returning null if it is invalid."""
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d') AND {expr} >= '0001'
        THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S') END"""


def half_up_sql(numerator: str, denominator: str = "1", scale: int = 2) -> str:
    """Build SQL that rounds a quotient half-up to ``scale`` decimal places, using exact integer arithmetic."""
    dividend = f"(({numerator}) * 1000000)::HUGEINT"
    divisor = f"(nullif({denominator}, 0)::HUGEINT * 1000000)"
    return f"(sign({dividend}) * ((2 * {10**scale} * abs({dividend}) + {divisor}) // (2 * {divisor})))::DOUBLE / {10**scale}"


def strict_json_sql(expr: str) -> str:
    """Build SQL that checks if a string is a single strict JSON value.

    DuckDB's ``json_valid`` alone also accepts NaN and trailing commas.
    """
    masked_json = rf"""regexp_replace({expr}, '"(?:[^"\\]|\\.)*"', '0', 'g')"""
    return rf"(json_valid({expr}) AND NOT regexp_matches({masked_json}, '(?i),\s*[\]}}]|nan|inf'))"


def csv_records_sql(
    lines_table: str,
    schema: StructType,
    unquoted_expr: str = "field",
    null_text: str = "",
) -> str:
    """Build SQL that parses a table of raw CSV lines into typed records.

    ``unquoted_expr`` is the SQL expression that produces the value of an unquoted ``field``.
    """
    type_patterns = {
        "string": "(?s).+",
        "integer": r"[+-]?\d+",
        "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
        "boolean": "(?i)true|false",
    }
    columns = ", ".join(
        f"CASE WHEN regexp_full_match(fields[{i}], '{type_patterns[field.dataType.typeName()]}') "
        f"THEN try_cast(fields[{i}] AS {field.dataType.typeName()}) END AS {field.name}"
        for i, field in enumerate(schema, start=1)
    )
    return rf"""(
    SELECT *, {columns}
    FROM (
        SELECT *, [
            nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE {unquoted_expr} END, '{null_text}')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS fields
        FROM {lines_table}
        WHERE regexp_matches(line_text, '[^ \t\r\n]')
        QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name)
    ))"""


def _event_fields_sql(source: str) -> str:
    def int_field_sql(path: str) -> str:
        return f"CASE WHEN json_type(event, '$.{path}') LIKE '%INT' THEN try_cast(event->>'$.{path}' AS INT) END"

    return rf"""(
    SELECT *,
        event->>'$.application_id' AS application_id,
        event->>'$.customer.customer_id' AS customer_id,
        event->>'$.customer.region' AS region_code,
        {int_field_sql("loan.amount")} AS loan_amount,
        {int_field_sql("loan.term_months")} AS loan_term_months,
        {int_field_sql("scoring.score")} AS scoring_score,
        event->>'$.scoring.risk_level' AS scoring_risk_level,
        CASE WHEN json_type(event, '$.documents') = 'ARRAY' THEN [
            {{'type': json_extract_string(item, '$.type'), 'status': json_extract_string(item, '$.status')}}
            FOR item IN json_extract(event, '$.documents[*]')
        ] END AS documents,
        event->>'$.decision_status' AS decision_status,
        CASE WHEN regexp_full_match(event->>'$.submitted_at', '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d(\d\d)?)')
            THEN make_timestamp(epoch_us(
                try_strptime(replace(event->>'$.submitted_at', 'Z', '+00'), '%Y-%m-%dT%H:%M:%S%z')))
        END AS submitted_at
    FROM (
        SELECT *, CASE WHEN regexp_matches(payload, '^\s*\{{') AND {strict_json_sql("payload")}
            THEN payload::JSON END AS event
        FROM {source}
        WHERE regexp_matches(payload, '[^ \t\r\n]')
    ))"""


def flat_rows_sql(source: str) -> str:
    """Build SQL that parses and flattens the events in a relation's ``payload`` column."""
    return f"""(
    SELECT *, document.type AS document_type, document.status AS document_status,
        coalesce(len(documents), -1)::INT AS documents_count
    FROM (
        SELECT *, unnest(CASE WHEN len(documents) > 0 THEN documents ELSE [NULL] END) AS document
        FROM {_event_fields_sql(source)}
    ))"""


def cleaned_sql(source: str) -> str:
    """Build SQL that cleans the applications in the ``source`` relation."""
    return f"""(
    SELECT * REPLACE (
            coalesce(requested_amount, 0) AS requested_amount,
            coalesce(approved_amount, 0) AS approved_amount,
            coalesce(processing_time_sec, 0) AS processing_time_sec),
        {valid_time_sql("event_time")} AS event_timestamp,
        event_timestamp::DATE AS event_date,
        strftime(event_timestamp, '%Y-%m') AS event_month,
        coalesce(decision_status = 'approved', false)::INT AS is_approved,
        coalesce(decision_status = 'rejected', false)::INT AS is_rejected,
        coalesce(decision_status = 'manual_review', false)::INT AS is_manual_review
    FROM {source})"""


APPLICATION_COLUMNS_SQL = ", ".join(schemas.APPLICATION.names)
CALL_COLUMNS_SQL = ", ".join(schemas.CALL.names)
LOG_ORDER_SQL = ", ".join(schemas.LOG_ORDER)
ENVELOPE_COLUMNS_SQL = ", ".join(
    f"{name} AS {alias}" for name, alias in events.ENVELOPE_COLUMN_MAP.items()
)
FLAT_EVENT_COLUMNS_SQL = ", ".join(events.FLAT_EVENT_COLUMNS)

CLEANED_SQL = cleaned_sql("applications")
APPLICATION_RECORDS_SQL = csv_records_sql("application_lines", schemas.APPLICATION)
CALL_RECORDS_SQL = csv_records_sql("call_lines", schemas.CALL)
DELIVERED_APPLICATIONS_SQL = (
    f"(SELECT {APPLICATION_COLUMNS_SQL} FROM {APPLICATION_RECORDS_SQL})"
)

FILINGS_SQL = f"""(
    SELECT customer_id, application_id, min(event_timestamp) AS filed_at,
        min(event_timestamp) FILTER (is_rejected = 1) AS rejected_at, max(is_approved) = 1 AS approved
    FROM {CLEANED_SQL}
    WHERE customer_id IS NOT NULL AND application_id IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY customer_id, application_id)"""

TIMED_CALLS_SQL = f"""(
    SELECT *, {valid_time_sql("call_time")} AS called_at,
        CASE WHEN starts_with(client_id, 'client_') THEN 'cust_' || client_id[8:] END AS customer_id
    FROM calls)"""

MESSAGES_SQL = """(
    SELECT topic, msg_partition, msg_offset, make_timestamp(epoch_us(msg_timestamp)) AS msg_timestamp,
        decode(msg_value) AS payload
    FROM loan_messages)"""

EVENTS_SQL = _event_fields_sql(MESSAGES_SQL)
FLAT_ROWS_SQL = flat_rows_sql(MESSAGES_SQL)

LAST_EVENTS_SQL = f"""(
    SELECT *, count(*) OVER (PARTITION BY application_id) AS events_count
    FROM {EVENTS_SQL}
    WHERE application_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY ({LOG_ORDER_SQL}) DESC) = 1)"""

CHECKED_LINES_SQL = f"""(
    SELECT file_name, line_no, line_text, line_text AS payload, parsed->>'$.application_id' AS message_key,
        CASE WHEN line_text = '' THEN NULL
            WHEN parsed IS NULL THEN 'not_json'
            WHEN json_type(parsed) != 'OBJECT' THEN 'not_object'
            WHEN json_type(parsed, '$.application_id') NOT IN ('VARCHAR', 'NULL') THEN 'id_not_text'
        END AS reason
    FROM (
        SELECT *, CASE WHEN {strict_json_sql("line_text")} THEN line_text::JSON END AS parsed FROM loan_event_lines
    ))"""

PUBLISHABLE_LINES_SQL = (
    f"(SELECT * FROM {CHECKED_LINES_SQL} WHERE reason IS NULL AND line_text != '')"
)
