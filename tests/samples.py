"""Test data builders with valid defaults that tests override as needed. All data is synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendmill import schemas

START = datetime(2025, 3, 1)
HOUR, DAY = 3600, 86400


def timestamp_at(seconds: float) -> datetime:
    """Return the naive UTC datetime ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def csv_timestamp(seconds: int) -> str:
    """Format ``timestamp_at(seconds)`` for CSV files."""
    return f"{timestamp_at(seconds):%Y-%m-%d %H:%M:%S}"


def iso_timestamp(seconds: int) -> str:
    """Format ``timestamp_at(seconds)`` as ISO 8601 for loan events."""
    return f"{timestamp_at(seconds):%Y-%m-%dT%H:%M:%SZ}"


def application(application_id: str | None = "app_1", **changes: object) -> dict:
    """Build a row for an approved application."""
    values = (
        application_id,
        csv_timestamp(0),
        "cust_1",
        "north",
        "cash_loan",
        1000.0,
        12,
        700,
        "medium",
        "approved",
        900.0,
    )
    return (
        dict(zip(schemas.APPLICATION.names, (*values, "web", False, 10.0), strict=True))
        | changes
    )


def call(call_id: str | None = "call_1", **changes: object) -> dict:
    """Build a row for an answered call."""
    values = (
        call_id,
        csv_timestamp(0),
        "client_1",
        "north",
        "cash_loan",
        "answered",
        "interested",
        60,
        True,
    )
    return dict(zip(schemas.CALL.names, values, strict=True)) | changes


def event(
    application_id: object = "loan_1", customer_id: object = "cust_1", **changes: object
) -> str:
    """Build the JSON payload of an approved loan event with one verified document."""
    payload = {
        "application_id": application_id,
        "customer": {"customer_id": customer_id, "region": "north"},
        "loan": {"amount": 1000, "term_months": 12},
        "scoring": {"score": 700, "risk_level": "medium"},
        "documents": [{"type": "passport", "status": "verified"}],
        "decision_status": "approved",
        "submitted_at": iso_timestamp(0),
    }
    return json.dumps(payload | changes, separators=(",", ":"), ensure_ascii=False)


def message(
    offset: int,
    value: str | None,
    sent: float = 0,
    partition: int = 0,
    **changes: object,
) -> dict:
    """Build a message row timestamped ``sent`` seconds after ``START``."""
    payload = None if value is None else value.encode()
    values = (
        offset,
        partition,
        "loans",
        timestamp_at(sent).replace(tzinfo=UTC),
        0,
        None,
        payload,
    )
    return dict(zip(schemas.MESSAGE.names, values, strict=True)) | changes


def csv_line(row: Mapping[str, object]) -> str:
    """Serialize a row as a CSV record."""

    def format_field(value: object) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"' if "," in text or '"' in text else text
        )

    return ",".join(map(format_field, row.values()))


def table(rows: Iterable[Mapping[str, object]], schema: StructType) -> pa.Table:
    """Convert rows to an Arrow table using the given Spark schema."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def applications(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a DataFrame from ``application`` rows."""
    return spark.createDataFrame(table(rows, schemas.APPLICATION), schemas.APPLICATION)


def calls(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a DataFrame from ``call`` rows."""
    return spark.createDataFrame(table(rows, schemas.CALL), schemas.CALL)


def messages(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a DataFrame from ``message`` rows."""
    return spark.createDataFrame(table(rows, schemas.MESSAGE), schemas.MESSAGE)


def write_lines(path: Path, *lines: str) -> str:
    """Write a text file and return its parent directory, which is created if needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path.parent)


def write_csv(path: Path, *rows: dict) -> str:
    """Write one or more rows to a CSV file with a header and return its parent directory."""
    return write_lines(path, ",".join(rows[0]), *map(csv_line, rows))
