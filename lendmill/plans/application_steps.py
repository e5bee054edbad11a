"""Individual transformation steps from raw applications to marts, exposed as queries for tracing data lineage."""

from pyspark.sql import DataFrame, SparkSession

from lendmill.operators import applications, charts, marts
from lendmill.plans import tables
from lendmill.plans.sql_views import APPLICATION_COLUMNS_SQL, CLEANED_SQL, half_up_sql


def _derive_from_event_time(
    spark: SparkSession, data_dir: str, column: str
) -> DataFrame:
    parsed = applications.with_event_times(tables.applications(spark, data_dir))
    return parsed.select("application_id", "event_time", column)


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each application's ``event_time`` as a timestamp; null unless it is valid and in the exact format."""
    return _derive_from_event_time(spark, data_dir, "event_timestamp")


PARSE_EVENT_TIME_SQL = (
    f"SELECT application_id, event_time, event_timestamp FROM {CLEANED_SQL}"
)


def event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each application's ``event_date``, the grouping key of the daily mart."""
    return _derive_from_event_time(spark, data_dir, "event_date")


EVENT_DATE_SQL = f"SELECT application_id, event_time, event_date FROM {CLEANED_SQL}"


def event_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each application's ``event_month``, the partition it is stored in."""
    return _derive_from_event_time(spark, data_dir, "event_month")


EVENT_MONTH_SQL = f"SELECT application_id, event_time, event_month FROM {CLEANED_SQL}"


def decision_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each application's status as three 0/1 flags, all of which are 0 for an unknown status."""
    statuses = tables.applications(spark, data_dir).select(
        "application_id", "decision_status"
    )
    return applications.with_decision_flags(statuses)


DECISION_FLAGS_SQL = f"""
    SELECT application_id, decision_status, is_approved, is_rejected, is_manual_review FROM {CLEANED_SQL}"""


def null_fill_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The applications with missing amounts and processing times as zero, and all else as it was."""
    return applications.fill_measures(tables.applications(spark, data_dir))


NULL_FILL_MEASURES_SQL = f"SELECT {APPLICATION_COLUMNS_SQL} FROM {CLEANED_SQL}"


def approval_pct_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's calculated field: 100 for an approved application and 0 otherwise."""
    df = charts.with_approval_pct(tables.read_cleaned_applications(spark, data_dir))
    return df.select("application_id", "decision_status", "approval_rate_pct")


APPROVAL_PCT_FIELD_SQL = f"""
    SELECT application_id, decision_status, is_approved * 100 AS approval_rate_pct FROM {CLEANED_SQL}"""


def approval_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approval rate per product using the same logic as the marts."""
    counts = marts.aggregate_totals(
        tables.read_cleaned_applications(spark, data_dir), ["product_type"]
    )
    return marts.with_approval_rate(
        counts.select("product_type", "applications_count", "approved_count")
    )


APPROVAL_RATE_SQL = f"""
    SELECT product_type, count(*) AS applications_count, sum(is_approved)::BIGINT AS approved_count,
        {half_up_sql("approved_count", "applications_count", 4)} AS approval_rate
    FROM {CLEANED_SQL} GROUP BY product_type"""


def sort_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per day in the daily mart's sort order: ascending by date, nulls first."""
    return marts.build(
        tables.read_cleaned_applications(spark, data_dir), marts.BY_DAY
    ).select("event_date", "applications_count")


SORT_BY_DAY_SQL = f"""
    SELECT event_date, count(*) AS applications_count FROM {CLEANED_SQL} GROUP BY ALL ORDER BY event_date NULLS FIRST"""
