"""Clean the application history and deduplicate it to the latest version of each application."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when, zeroifnull

from lendmill import schemas
from lendmill.functions import times
from lendmill.operators.rows import with_column_evaluated_once, get_max_row_per_key

# Measures whose nulls are filled with zero. A missing credit score stays null.
ZERO_FILL_COLUMNS = ("requested_amount", "approved_amount", "processing_time_sec")


def clean(applications: DataFrame) -> DataFrame:
    """Fill missing measures and add parsed times and decision flags. No row is dropped or merged."""
    return with_decision_flags(with_event_times(fill_measures(applications)))


def fill_measures(applications: DataFrame) -> DataFrame:
    """Replace null, but not NaN, with zero in the amounts and the processing time."""
    return applications.withColumns(
        {name: zeroifnull(name) for name in ZERO_FILL_COLUMNS}
    )


def with_event_times(applications: DataFrame) -> DataFrame:
    """Add ``event_timestamp``, ``event_date`` and ``event_month``, null unless ``event_time`` is valid."""
    return _with_date_columns(
        applications.withColumn(
            "event_timestamp", times.parse_plain_time(col("event_time"))
        )
    )


def with_decision_flags(applications: DataFrame) -> DataFrame:
    """Add a 0/1 column ``is_<decision>`` per decision. All flags are 0 for a null or unrecognized status."""
    status = col("decision_status")
    return applications.withColumns(
        {
            f"is_{name}": status.eqNullSafe(name).cast("int")
            for name in schemas.DECISIONS
        }
    )


def filter_valid_event_times(applications: DataFrame) -> DataFrame:
    """Keep rows with a valid ``event_time`` and add the same columns as ``with_event_times``."""
    parsed = with_column_evaluated_once(
        applications, "event_timestamp", times.parse_plain_time(col("event_time"))
    )
    return _with_date_columns(parsed.filter(col("event_timestamp").isNotNull()))


def aggregate_submissions(applications: DataFrame, **aggregates: Column) -> DataFrame:
    """Return ``filed_at`` (the earliest valid event time) and ``aggregates`` per customer and application."""
    with_ids = applications.filter(
        "customer_id IS NOT NULL AND application_id IS NOT NULL"
    )
    return (
        filter_valid_event_times(with_ids)
        .groupBy("customer_id", "application_id")
        .agg(
            F.min("event_timestamp").alias("filed_at"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
    )


def get_latest_versions(
    applications: DataFrame, partition_columns: Sequence[str] = ()
) -> DataFrame:
    """Return each application's latest row by event time, with its original row count as ``rows_count``.

    Rows without a valid time rank lowest and ties go to the greatest row, so the result is deterministic.
    ``partition_columns`` must be determined by the application ID and are kept in the output. Input that is
    already partitioned by them is not shuffled.
    """
    with_ids = applications.filter(col("application_id").isNotNull()).select(
        *schemas.APPLICATION.names, *partition_columns
    )
    recorded_at = times.parse_plain_time(col("event_time"))
    return get_max_row_per_key(
        with_ids,
        ["application_id", *partition_columns],
        [recorded_at],
        rows_count=count("*"),
    )


def get_current_rows(
    applications: DataFrame, origin: str, partition_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the latest version of each application, tagged with its ``origin``: ``stored`` or ``delivered``."""
    return (
        get_latest_versions(applications, partition_columns)
        .drop("rows_count")
        .withColumn("origin", lit(origin))
    )


def get_rows_to_upsert(delivered: DataFrame, current: DataFrame) -> DataFrame:
    """Return the delivered rows (from ``get_current_rows``) that are new or supersede the table's current row.

    The later valid event time takes precedence, so a late-arriving older version never overwrites a newer one.
    Ties go to a delivered row over a stored one, and then to the greater row.
    """
    join_key = ["application_id"]
    is_delivered = col("origin") == "delivered"
    precedence = struct(
        times.parse_plain_time(col("event_time")).alias("recorded_at"),
        is_delivered.alias("delivered"),
        # A stored row loses every tie, so its fields need not be shuffled.
        when(is_delivered, struct(*schemas.APPLICATION.names[1:])).alias("fields"),
    )
    # Use an inner join: the optimizer would push a semi join below the projection and shuffle whole rows.
    matched = current.select("application_id", precedence.alias("held")).join(
        delivered.select(*join_key), join_key
    )
    joined = delivered.join(matched, join_key, "left")
    return joined.filter(col("held").isNull() | (precedence > col("held"))).drop("held")


def _with_date_columns(df: DataFrame) -> DataFrame:
    event_date = times.utc_date(col("event_timestamp"))
    return df.withColumns(
        {"event_date": event_date, "event_month": times.month_label(event_date)}
    )
