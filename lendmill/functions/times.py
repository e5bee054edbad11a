"""Strict time parsing and UTC calendar fields, independent of the session's time zone."""

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    month,
    pmod,
    replace,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    unix_timestamp,
    when,
    year,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The source data uses two timestamp formats: 2025-03-01 09:05:00 in CSV files and 2025-03-01T09:05:00Z
# (or +03, or +0530) in loan events.
_PLAIN_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_ISO_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:Z|[+-]\d\d(?:\d\d)?)\z"

_FORMAT_TOKEN_RE = re.compile(r"'[^']+'|([A-Za-z])\1*|.", re.DOTALL)
_DIGIT_LETTERS = "yMdHmsS"
_FORMAT_TOKEN_PATTERNS = {
    "[": "(?:",
    "]": ")?",
    "X": r"(?:Z|[+-]\d\d(?:\d\d)?)",
    "XX": r"(?:Z|[+-]\d{4})",
    "XXX": r"(?:Z|[+-]\d\d:\d\d)",
}


def parse_plain_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as UTC. Return null for other formats or invalid dates."""
    return when(
        text.rlike(_PLAIN_TIME_PATTERN),
        timestamp_seconds(unix_timestamp(text.try_cast("timestamp_ntz"))),
    )


def parse_iso_time(text: Column) -> Column:
    """Parse a whole-second ISO 8601 timestamp ending in ``Z``, ``+hh`` or ``+hhmm``. Return null otherwise."""
    return when(text.rlike(_ISO_TIME_PATTERN), text.try_cast("timestamp"))


def parse_formatted_time(text: Column, time_format: str) -> Column:
    """Parse a timestamp using a Spark datetime pattern, defaulting to UTC if it has no offset.

    Supports ``y M d H m s S X``, literals and optional sections. Stricter than Spark's parser:
    numeric fields require exactly one digit per pattern letter, and literals are case-sensitive.
    """

    def token_to_regex(token: re.Match) -> str:
        if token[0] in _FORMAT_TOKEN_PATTERNS:
            return _FORMAT_TOKEN_PATTERNS[token[0]]
        if token[1] and token[1] not in _DIGIT_LETTERS:
            raise ValueError(
                f"The time format {time_format} has the unsupported field {token[0]}"
            )
        return rf"\d{{{len(token[0])}}}" if token[1] else re.escape(token[0].strip("'"))

    parsed_as_utc = try_to_timestamp(concat(text, lit("|Z")), lit(f"{time_format}'|'X"))
    # If the input's offset conflicts with the appended UTC offset, fall back to parsing it unchanged.
    timestamp = coalesce(parsed_as_utc, try_to_timestamp(text, lit(time_format)))
    return when(
        text.rlike(rf"\A(?!0000){_FORMAT_TOKEN_RE.sub(token_to_regex, time_format)}\z"),
        timestamp,
    )


def format_plain_time(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, dropping fractional seconds."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")


def format_iso_time(timestamp: Column) -> Column:
    """Format a timestamp as ISO 8601 in UTC, dropping fractional seconds."""
    return concat(replace(format_plain_time(timestamp), lit(" "), lit("T")), lit("Z"))


def time_bucket(timestamp: Column, width_sec: int) -> Column:
    """Return the index of the timestamp's ``width_sec``-second bucket, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / width_sec)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return pmod(time_bucket(timestamp, HOUR), lit(24))


def utc_midnight(day: date) -> Column:
    """Return the timestamp of midnight UTC at the start of ``day``."""
    return timestamp_seconds(lit((day - date(1970, 1, 1)).days * DAY))


def month_label(date_col: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring(date_col.cast("string"), 1, 7)


def month_index(date_col: Column) -> Column:
    """Return a sequential index that increments by one per calendar month."""
    return year(date_col) * 12 + month(date_col)


def add_seconds(timestamp: Column, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp, unaffected by daylight saving transitions."""
    return timestamp_micros(unix_micros(timestamp) + seconds * 1_000_000)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return unix_seconds(end) - unix_seconds(start)
