"""Application queries: CSV ingestion, cleaning, reporting marts and incremental refresh."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lendmill import schemas
from lendmill.concurrency import run_concurrently
from lendmill.jobs import applications as jobs
from lendmill.jobs import incremental
from lendmill.operators import marts
from lendmill.operators.applications import get_latest_versions
from lendmill.operators.rows import union_all
from lendmill.operators.versions import diff_versions
from lendmill.plans import tables
from lendmill.plans.sql_views import (
    APPLICATION_COLUMNS_SQL,
    CLEANED_SQL,
    DELIVERED_APPLICATIONS_SQL,
    cleaned_sql,
    half_up_sql,
    valid_time_sql,
)
from lendmill.scratch import create_scratch_folder
from lendmill.sources import deliveries


def _mart_sql(source: str, keys: str, exclude_columns: str = "") -> str:
    return f"""
    SELECT * {exclude_columns and f"EXCLUDE ({exclude_columns})"} FROM (
        SELECT {keys}, count(*) AS applications_count,
            sum(is_approved)::BIGINT AS approved_count,
            sum(is_rejected)::BIGINT AS rejected_count,
            sum(is_manual_review)::BIGINT AS manual_review_count,
            {half_up_sql("sum(requested_amount::DECIMAL(30, 6))")} AS requested_amount_total,
            {half_up_sql("sum(approved_amount::DECIMAL(30, 6))")} AS approved_amount_total,
            {half_up_sql("sum(requested_amount::DECIMAL(30, 6))", "count(*)")} AS avg_requested_amount,
            {half_up_sql("sum(approved_amount::DECIMAL(30, 6))", "count(*)")} AS avg_approved_amount,
            {half_up_sql("sum(credit_score)", "count(credit_score)")} AS avg_credit_score,
            {half_up_sql("sum(processing_time_sec::DECIMAL(30, 6))", "count(*)")} AS avg_processing_time_sec,
            {half_up_sql("sum(is_approved)", "count(*)", 4)} AS approval_rate
        FROM {cleaned_sql(source)}
        GROUP BY {keys})"""


def _region_product_mart_sql(source: str) -> str:
    return _mart_sql(source, "region_code, product_type, risk_level")


def _daily_mart_sql(source: str) -> str:
    return _mart_sql(source, "event_date", "avg_requested_amount, avg_approved_amount")


def _channel_mart_sql(source: str) -> str:
    return _mart_sql(
        source,
        "channel, employee_review_flag",
        "requested_amount_total, approved_amount_total",
    )


_MART_KEYS = ("mart", *(key for mart in marts.MARTS for key in mart.keys))


def _all_marts_sql(source: str) -> str:
    return f"""
    SELECT {", ".join(_MART_KEYS)}, * EXCLUDE ({", ".join(_MART_KEYS)})
    FROM (
        SELECT 'agg_by_region_product' AS mart, * FROM ({_region_product_mart_sql(source)})
        UNION ALL BY NAME SELECT 'agg_by_day' AS mart, * FROM ({_daily_mart_sql(source)})
        UNION ALL BY NAME SELECT 'agg_by_channel' AS mart, * FROM ({_channel_mart_sql(source)}))"""


def _union_marts(mart_dfs: dict[str, DataFrame]) -> DataFrame:
    union_df = union_all(
        mart_dfs[mart.name].withColumn("mart", lit(mart.name)) for mart in marts.MARTS
    )
    return union_df.select(
        *_MART_KEYS, *(name for name in union_df.columns if name not in _MART_KEYS)
    )


_LATEST_FIRST_SQL = f"{valid_time_sql('event_time')} DESC NULLS LAST"
_GREATEST_FIRST_SQL = ", ".join(
    f"{name} DESC NULLS LAST" for name in schemas.APPLICATION.names
)


def applications_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cleaned table and three marts from the input CSV files, and return the union of the marts.

    The ``mart`` column identifies each row's mart; keys and measures that do not apply to it are null. Input
    records are not deduplicated.
    """
    input_path = tables.unpack_archive(spark, data_dir, "application_lines")
    return _union_marts(
        jobs.build_marts(spark, input_path, create_scratch_folder(spark, "marts"))
    )


APPLICATIONS_BATCH_JOB_SQL = (
    f"WITH delivered AS {DELIVERED_APPLICATIONS_SQL} {_all_marts_sql('delivered')}"
)


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the input CSV files with an explicit schema, setting malformed fields to null and keeping their rows.

    Each file's first non-blank line is its header. Fields are mapped by position, strings are not trimmed, and
    extra fields are dropped.
    """
    input_path = tables.unpack_archive(spark, data_dir, "application_lines")
    return deliveries.read_csv_records(spark, input_path, schemas.APPLICATION).drop(
        "file_name"
    )


CSV_SCAN_TYPED_SQL = f"SELECT * FROM {DELIVERED_APPLICATIONS_SQL}"


def applications_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return applications with null measures filled with zero, parsed timestamps and decision flags.

    Rows are not filtered or deduplicated. If ``event_time`` does not match the expected format exactly, the three
    derived time columns are null.
    """
    return tables.read_cleaned_applications(spark, data_dir)


APPLICATIONS_CLEANED_SQL = f"SELECT * FROM {CLEANED_SQL}"


def agg_by_region_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate application counts, decisions and amounts by region, product and risk level.

    Counts are row counts, not distinct ID counts. Null amounts and processing times are treated as zero, and null
    scores are ignored. Amounts and averages are rounded half-up to two decimal places, the approval rate to four.
    """
    return marts.build(
        tables.read_cleaned_applications(spark, data_dir), marts.BY_REGION_PRODUCT
    )


AGG_BY_REGION_PRODUCT_SQL = _region_product_mart_sql("applications")


def agg_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate application counts, decisions and amounts by day, sorted by date with nulls first.

    The measures match ``agg_by_region_product``, excluding the average amounts. Days with no rows are omitted.
    """
    return marts.build(tables.read_cleaned_applications(spark, data_dir), marts.BY_DAY)


AGG_BY_DAY_SQL = f"{_daily_mart_sql('applications')} ORDER BY event_date NULLS FIRST"


def agg_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decisions, mean amounts and processing time by channel and employee review.

    The measures are those of ``agg_by_region_product`` without the totals. A missing flag is a group apart from
    false.
    """
    return marts.build(
        tables.read_cleaned_applications(spark, data_dir), marts.BY_CHANNEL
    )


AGG_BY_CHANNEL_SQL = _channel_mart_sql("applications")


def applications_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each application, with the row count of its history.

    Records are ranked by latest valid timestamp, with ties broken by all columns descending, so the result is
    independent of input order. Rows with a null ID are excluded.
    """
    return get_latest_versions(tables.applications(spark, data_dir, spread=True))


APPLICATIONS_LATEST_VERSION_SQL = f"""
    SELECT *, count(*) OVER (PARTITION BY application_id) AS rows_count
    FROM applications
    WHERE application_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY {_LATEST_FIRST_SQL}, {_GREATEST_FIRST_SQL}) = 1"""


def application_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of the columns that changed between consecutive versions of each application.

    One row per version after the first. Exact duplicates and rows without a valid timestamp are excluded before
    versions are compared.
    """
    return diff_versions(tables.applications(spark, data_dir))


_VERSION_COLUMNS = schemas.APPLICATION.names[2:]
APPLICATION_VERSION_CHANGES_SQL = f"""
    WITH versions AS (
        SELECT DISTINCT *, {valid_time_sql("event_time")} AS changed_at FROM applications
        WHERE application_id IS NOT NULL AND changed_at IS NOT NULL),
    linked AS (
        SELECT *, lag(versions) OVER (PARTITION BY application_id
            ORDER BY changed_at, {", ".join(f"{name} NULLS FIRST" for name in _VERSION_COLUMNS)}) AS previous
        FROM versions)
    SELECT application_id, previous.changed_at AS previous_at, changed_at,
        concat_ws(',',
            {", ".join(f"if({name} IS DISTINCT FROM previous.{name}, '{name}', NULL)" for name in _VERSION_COLUMNS)}
        ) AS changed_columns,
        previous.decision_status AS previous_status, decision_status
    FROM linked WHERE previous_at IS NOT NULL"""


def applications_merge_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current applications table, upsert the input files and return the table with each row's origin.

    One row per ID. The record with the latest valid timestamp is kept, so late-arriving older versions are ignored;
    on a tie, the incoming row replaces the existing one. Rows with a null ID are quarantined.
    """
    table_path = create_scratch_folder(spark, "current-applications")
    input_path, _ = run_concurrently(
        spark,
        lambda: tables.unpack_archive(spark, data_dir, "application_lines"),
        lambda: jobs.write_current_table(
            tables.applications(spark, data_dir), table_path
        ),
    )
    return jobs.merge_deliveries(spark, input_path, table_path)


APPLICATIONS_MERGE_DELIVERIES_SQL = f"""
    SELECT {APPLICATION_COLUMNS_SQL}, origin
    FROM (
        SELECT *, 'stored' AS origin FROM applications
        UNION ALL SELECT *, 'delivered' FROM {DELIVERED_APPLICATIONS_SQL})
    WHERE application_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY application_id
        ORDER BY {_LATEST_FIRST_SQL}, origin = 'delivered' DESC, {_GREATEST_FIRST_SQL}) = 1"""


def daily_mart_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the daily mart, refresh it incrementally from the input files and flag the recomputed days.

    The result equals ``agg_by_day`` over the union of historical and incoming records. ``refreshed`` is true for
    every day with an incoming record, no matter how late that record arrives.
    """
    output_dir = create_scratch_folder(spark, "daily-mart")
    input_path = tables.get_table_path(spark, data_dir, "application_lines")
    incremental.initialize_marts(
        tables.applications(spark, data_dir), output_dir, [marts.BY_DAY]
    )
    return incremental.refresh_marts(spark, input_path, output_dir)[marts.BY_DAY.name]


DAILY_MART_INCREMENTAL_REFRESH_SQL = f"""
    WITH delivered AS {DELIVERED_APPLICATIONS_SQL},
        touched AS (SELECT DISTINCT event_date, true AS refreshed FROM {cleaned_sql("delivered")})
    SELECT mart.*, coalesce(refreshed, false) AS refreshed
    FROM ({_daily_mart_sql("(SELECT * FROM applications UNION ALL SELECT * FROM delivered)")}) AS mart
    LEFT JOIN touched ON mart.event_date IS NOT DISTINCT FROM touched.event_date"""


def marts_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize all three marts, refresh them incrementally from the input files and flag the recomputed groups.

    The output layout follows ``applications_batch_job``. The values equal a full rebuild from the union of
    historical and incoming records.
    """
    output_dir = create_scratch_folder(spark, "marts")
    incremental.initialize_marts(tables.applications(spark, data_dir), output_dir)
    return _union_marts(
        incremental.refresh_marts(
            spark,
            tables.get_table_path(spark, data_dir, "application_lines"),
            output_dir,
        )
    )


MARTS_INCREMENTAL_REFRESH_SQL = f"""
    WITH delivered AS {DELIVERED_APPLICATIONS_SQL},
        together AS (SELECT * FROM applications UNION ALL SELECT * FROM delivered)
    SELECT whole.*, touched.mart IS NOT NULL AS refreshed
    FROM ({_all_marts_sql("together")}) AS whole
    LEFT JOIN ({_all_marts_sql("delivered")}) AS touched
        ON {" AND ".join(f"whole.{key} IS NOT DISTINCT FROM touched.{key}" for key in _MART_KEYS)}"""
