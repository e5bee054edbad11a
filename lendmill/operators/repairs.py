"""Repair values that the strict readers reject but whose meaning is unambiguous.

The readers never guess, so a slightly malformed value results in a separate category, a null date or a dead
letter. Repairs run as a separate step that reports its changes and leaves the source data unmodified.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get_json_object,
    regexp_replace,
    rint,
    struct,
    trim,
    when,
)
from pyspark.sql.types import DoubleType

from lendmill import schemas
from lendmill.functions import csv_text, times
from lendmill.operators import events
from lendmill.operators.profiling import find_spelling_variants
from lendmill.operators.rows import changed_columns
from lendmill.operators.skew import look_up
from lendmill.scratch import materialize

# Regex replacements, applied in order, that normalize timestamps to the format used in CSV files.
_PLAIN_TIME_REPLACEMENTS = (
    (r"\A(\d\d)\.(\d\d)\.(\d{4})", "$3-$2-$1"),  # 01.03.2025 09:05:00
    (r"\A(.{10})T", "$1 "),  # 2025-03-01T09:05:00
    (r"\A(.{19})\.\d+\z", "$1"),  # 2025-03-01 09:05:00.250
    (r"\A(.{10})\z", "$1 00:00"),  # 2025-03-01
    (r"\A(.{16})\z", "$1:00"),  # 2025-03-01 09:05
)
# The equivalent for loan events. Timestamps without a time zone are ambiguous, so they are not repaired.
_ISO_TIME_REPLACEMENTS = (
    (r"\A(.{19})\.\d+", "$1"),  # 2025-03-01T09:05:00.125Z
    (r"\A(.{19}[+-]\d\d):(?=\d)", "$1"),  # 2025-03-01T09:05:00+03:00
)


def repair_applications(applications: DataFrame) -> DataFrame:
    """Normalize ``event_time`` to the standard format and categorical values to their most common spelling.

    ``repaired_columns`` lists the modified columns and is empty for most rows. A date without a time defaults to
    midnight; an invalid timestamp is left unchanged. No rows are dropped.
    """
    columns = schemas.APPLICATION.names
    variants = materialize(
        find_spelling_variants(applications, schemas.APPLICATION_CATEGORIES), "variants"
    )
    repaired = applications.select(*columns, struct(*columns).alias("original"))
    for name in schemas.APPLICATION_CATEGORIES:
        column_variants = variants.filter(col("column_name") == name).select(
            col("variant").alias(name), "usual_value"
        )
        normalized = look_up(repaired, column_variants, [name], "left").withColumn(
            name, coalesce("usual_value", name)
        )
        repaired = normalized.drop("usual_value")

    raw_time = col("event_time")
    normalized_time = times.format_plain_time(
        times.parse_plain_time(
            _apply_regex_replacements(raw_time, _PLAIN_TIME_REPLACEMENTS)
        )
    )
    event_time = coalesce(
        when(times.parse_plain_time(raw_time).isNull(), normalized_time), raw_time
    )
    repairable_columns = ["event_time", *schemas.APPLICATION_CATEGORIES]
    repaired_columns = changed_columns(
        col("original"), struct(*repairable_columns), repairable_columns
    )
    return repaired.withColumn("event_time", event_time).select(
        *columns, repaired_columns.alias("repaired_columns")
    )


def recover_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Return the dead letters that are valid under lenient amount and timestamp parsing, as flattened rows.

    An integer amount may be quoted or written like ``7.0``. A timestamp may have fractional seconds, which are
    truncated, and a colon in its zone offset. All other dead letters are excluded.
    """
    decoded = events.decode(dead_letters.withColumnRenamed("payload", "msg_value"))

    def get_raw_field(field: str) -> Column:
        return get_json_object("payload", f"$.{events.EVENT_PATHS[field]}")

    amount = csv_text.cast_field(get_raw_field("loan_amount"), DoubleType())
    repaired_fields = {
        "loan_amount": when(amount == rint(amount), amount.try_cast("int")),
        "submitted_at": times.parse_iso_time(
            _apply_regex_replacements(
                get_raw_field("submitted_at"), _ISO_TIME_REPLACEMENTS
            )
        ),
    }
    return events.flatten(
        decoded.withColumns(repaired_fields).dropna(
            subset=["application_id", *repaired_fields]
        )
    )


def _apply_regex_replacements(
    text: Column, replacements: tuple[tuple[str, str], ...]
) -> Column:
    text = trim(text)
    for pattern, replacement in replacements:
        text = regexp_replace(text, pattern, replacement)
    return text
