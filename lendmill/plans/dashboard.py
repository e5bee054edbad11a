"""Dashboard queries: six charts, the cube that backs the filters, and the refresh and export jobs."""

from pyspark.sql import DataFrame, SparkSession

from lendmill.concurrency import run_concurrently
from lendmill.jobs import dashboard as jobs
from lendmill.operators import charts, events
from lendmill.plans import tables
from lendmill.plans.sql_views import CLEANED_SQL, FLAT_ROWS_SQL
from lendmill.scratch import materialize, create_scratch_folder, allocate_scratch_paths


def apps_by_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct applications per decision status.

    An application whose decision changed is counted once under each status it had.
    """
    return charts.apps_by_decision(tables.read_cleaned_applications(spark, data_dir))


APPS_BY_DECISION_SQL = """
    SELECT decision_status, count(DISTINCT application_id) AS applications_count FROM applications GROUP BY ALL"""


def apps_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct applications per day.

    An application is counted once on each day it has a row. Rows without a valid timestamp are grouped under null.
    """
    return charts.apps_by_day(tables.read_cleaned_applications(spark, data_dir))


APPS_BY_DAY_SQL = f"""
    SELECT event_date, count(DISTINCT application_id) AS applications_count FROM {CLEANED_SQL} GROUP BY ALL"""


def approval_pct_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approval percentage per risk level.

    The result is an unrounded percentage of rows (0 to 100). Null or misspelt statuses count as not approved.
    """
    return charts.approval_pct_by_risk(
        tables.read_cleaned_applications(spark, data_dir)
    )


APPROVAL_PCT_BY_RISK_SQL = f"""
    SELECT risk_level, avg(is_approved * 100) AS approval_rate_pct FROM {CLEANED_SQL} GROUP BY ALL"""


def avg_amount_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average requested amount per product, treating null amounts as zero."""
    return charts.avg_amount_by_product(
        tables.read_cleaned_applications(spark, data_dir)
    )


AVG_AMOUNT_BY_PRODUCT_SQL = f"""
    SELECT product_type, favg(requested_amount) AS avg_requested_amount FROM {CLEANED_SQL} GROUP BY ALL"""


def apps_by_scoring_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct applications in the event stream per scoring risk level.

    Multiple documents and duplicate messages do not inflate the count.
    """
    return charts.apps_by_scoring_risk(
        tables.read_loan_events(spark, data_dir, "scoring_risk_level")
    )


APPS_BY_SCORING_RISK_SQL = f"""
    SELECT scoring_risk_level, count(DISTINCT application_id) AS applications_count FROM {FLAT_ROWS_SQL} GROUP BY ALL"""


def documents_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents in the event stream per verification status.

    Every flattened row with an application ID is counted, including rows from duplicate messages. An event with no
    documents is counted once under a null status.
    """
    return charts.documents_by_status(
        events.explode_documents(tables.read_loan_events(spark, data_dir, "documents"))
    )


DOCUMENTS_BY_STATUS_SQL = f"""
    SELECT document_status, count(application_id) AS documents_total FROM {FLAT_ROWS_SQL} GROUP BY ALL"""


def approval_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of the dashboard measures over region, product, risk level and channel.

    A rolled-up dimension is null and sets its bit in the ``rolled_up`` grouping ID (8, 4, 2 and 1 respectively),
    which distinguishes it from a null in the data. Distinct application counts are exact.
    """
    return charts.build_approval_cube(tables.read_cleaned_applications(spark, data_dir))


APPROVAL_CUBE_SQL = f"""
    SELECT grouping(region_code, product_type, risk_level, channel)::INT AS rolled_up,
        region_code, product_type, risk_level, channel,
        count(*) AS rows_count, count(DISTINCT application_id) AS applications_count,
        sum(is_approved)::BIGINT AS approved_count, fsum(requested_amount) AS requested_amount_total,
        sum(is_approved) / count(*) AS approval_rate
    FROM {CLEANED_SQL}
    GROUP BY CUBE (region_code, product_type, risk_level, channel)
    HAVING count(*) > 0"""


def dashboard_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six charts from cleaned applications and flattened events, write them and return the written rows.

    One row per ``chart`` and ``dimension`` value. ``metric`` holds the value from the query named by ``chart``.
    """
    flattened_df = events.explode_documents(
        tables.read_loan_events(spark, data_dir, "scoring_risk_level", "documents")
    )
    chart_events_df = materialize(
        flattened_df.select("application_id", "scoring_risk_level", "document_status"),
        "flat",
    )
    return jobs.write_chart_data(
        tables.read_cleaned_applications(spark, data_dir),
        chart_events_df,
        create_scratch_folder(spark, "dashboard"),
    )


DASHBOARD_REFRESH_JOB_SQL = " UNION ALL ".join(
    f"SELECT '{chart}' AS chart, dimension::VARCHAR AS dimension, metric::DOUBLE AS metric "
    f"FROM ({sql}) AS chart_rows(dimension, metric)"
    for chart, sql in {
        "apps_by_decision": APPS_BY_DECISION_SQL,
        "apps_by_day": APPS_BY_DAY_SQL,
        "approval_pct_by_risk": APPROVAL_PCT_BY_RISK_SQL,
        "avg_amount_by_product": AVG_AMOUNT_BY_PRODUCT_SQL,
        "apps_by_scoring_risk": APPS_BY_SCORING_RISK_SQL,
        "documents_by_status": DOCUMENTS_BY_STATUS_SQL,
    }.items()
)


def dashboard_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned and flattened tables as Parquet, export both to CSV and summarise each export.

    Row counts, distinct application counts and amount totals are computed by reading the CSV files back, so they
    serve as control totals for the upload.
    """
    cleaned_path, flattened_path, output_dir = allocate_scratch_paths(
        spark, "cleaned", "flat", "exports"
    )
    run_concurrently(
        spark,
        lambda: tables.read_cleaned_applications(
            spark, data_dir, spread=True
        ).write.parquet(cleaned_path),
        lambda: tables.read_flat_rows(spark, data_dir).write.parquet(flattened_path),
    )
    return jobs.export(spark, cleaned_path, flattened_path, output_dir)


# Reference SQL for the export summary columns that depend only on the input data.
EXPORT_CONTROL_TOTALS_SQL = f"""
    SELECT 'applications_cleaned' AS dataset, count(*) AS rows_count,
        count(DISTINCT application_id) AS applications_count, coalesce(fsum(requested_amount), 0) AS amount_total
    FROM applications
    UNION ALL
    SELECT 'loan_events_flattened', count(*), count(DISTINCT application_id), coalesce(sum(loan_amount), 0)
    FROM {FLAT_ROWS_SQL}"""
