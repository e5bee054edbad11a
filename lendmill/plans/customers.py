"""Customer queries: cross-source profiles, identity resolution, approved amounts and application patterns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendmill.jobs.retention import purge_inactive
from lendmill.operators import customers
from lendmill.operators.identity import build_identity_groups
from lendmill.operators.versions import find_duplicate_requests
from lendmill.plans import tables
from lendmill.plans.sql_views import (
    CLEANED_SQL,
    EVENTS_SQL,
    FILINGS_SQL,
    FLAT_ROWS_SQL,
    TIMED_CALLS_SQL,
    valid_time_sql,
)
from lendmill.scratch import allocate_scratch_paths

RETAIN_FROM = date(2025, 4, 1)


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate applications, loan events and marketing calls into one row per customer.

    Customers from any source are included, with zero counts and null timestamps for sources they are absent from.
    Each application is counted once, regardless of how many rows or events it has.
    """
    events_df = tables.read_loan_events(spark, data_dir, "customer_id", "submitted_at")
    return customers.build_overview(
        tables.applications(spark, data_dir), events_df, tables.calls(spark, data_dir)
    )


CUSTOMER_OVERVIEW_SQL = f"""
    WITH applied AS (
        SELECT customer_id, count(DISTINCT application_id) AS applications_count,
            count(DISTINCT application_id) FILTER (is_approved = 1) AS approved_count,
            max(event_timestamp) AS last_applied_at
        FROM {CLEANED_SQL} GROUP BY ALL),
    streamed AS (
        SELECT customer_id, count(DISTINCT application_id) AS streamed_count, max(submitted_at) AS last_submitted_at
        FROM {EVENTS_SQL} GROUP BY ALL),
    phoned AS (
        SELECT customer_id, count(*) AS calls_count, count(*) FILTER (call_status = 'answered') AS answered_count,
            max(called_at) AS last_called_at
        FROM {TIMED_CALLS_SQL} GROUP BY ALL)
    SELECT customer_id, coalesce(applications_count, 0) AS applications_count,
        coalesce(approved_count, 0) AS approved_count, last_applied_at,
        coalesce(streamed_count, 0) AS streamed_count, last_submitted_at,
        coalesce(calls_count, 0) AS calls_count, coalesce(answered_count, 0) AS answered_count, last_called_at
    FROM applied FULL JOIN streamed USING (customer_id) FULL JOIN phoned USING (customer_id)
    WHERE customer_id IS NOT NULL"""


def top_customers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by approved amount in each region, with their share of the regional total.

    Each application is counted once, at its maximum approved amount. Ties are broken by lowest customer ID. The
    regional total includes customers outside the top ten.
    """
    return customers.top_by_region(tables.applications(spark, data_dir))


TOP_CUSTOMERS_BY_REGION_SQL = """
    WITH loans AS (
        SELECT region_code, customer_id, application_id, max(approved_amount) AS amount
        FROM applications
        WHERE decision_status = 'approved' AND customer_id IS NOT NULL AND application_id IS NOT NULL
            AND isfinite(approved_amount) AND approved_amount > 0
        GROUP BY ALL),
    totals AS (SELECT region_code, customer_id, count(*) AS loans_count, fsum(amount) AS approved_total
        FROM loans GROUP BY ALL)
    SELECT region_code,
        row_number() OVER (PARTITION BY region_code ORDER BY approved_total DESC, customer_id)::INT AS rank_no,
        customer_id, loans_count, approved_total,
        approved_total / sum(approved_total) OVER (PARTITION BY region_code) AS region_share
    FROM totals QUALIFY rank_no <= 10"""


def application_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customer's recent prior applications for each application, a common indicator of loan stacking.

    One row per customer and application; ``filed_at`` is its earliest valid timestamp. The 1-hour, 24-hour and
    30-day lookback windows include the lower bound and exclude the second in which the application was filed.
    """
    return customers.application_velocity(tables.applications(spark, data_dir))


APPLICATION_VELOCITY_SQL = f"""
    SELECT customer_id, application_id, filed_at,
        count(*) OVER (history RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 SECOND PRECEDING) AS prior_1h,
        count(*) OVER (history RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 SECOND PRECEDING) AS prior_24h,
        count(*) OVER (history RANGE BETWEEN INTERVAL 720 HOURS PRECEDING AND INTERVAL 1 SECOND PRECEDING) AS prior_30d
    FROM {FILINGS_SQL}
    WINDOW history AS (PARTITION BY customer_id ORDER BY filed_at)"""


def duplicate_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate applications filed under a new ID within 24 hours, such as double submissions.

    Duplicates match on customer, product, amount and term. ``repeats_id`` is the previous matching application.
    """
    return find_duplicate_requests(tables.applications(spark, data_dir))


DUPLICATE_APPLICATIONS_SQL = f"""
    WITH requests AS (
        SELECT * FROM (
            SELECT customer_id, application_id, {valid_time_sql("event_time")} AS filed_at,
                product_type, requested_amount, term_months
            FROM applications)
        WHERE COLUMNS(*) IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY customer_id, application_id
            ORDER BY filed_at, product_type, requested_amount, term_months) = 1)
    SELECT *, lag(application_id) OVER alike AS repeats_id,
        date_diff('second', lag(filed_at) OVER alike, filed_at) AS gap_sec
    FROM requests
    WINDOW alike AS (
        PARTITION BY customer_id, product_type, requested_amount, term_months ORDER BY filed_at, application_id)
    QUALIFY gap_sec <= 86400"""


def reapplication_after_rejection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected application with the customer's next application within 30 days and its outcome.

    The next application is the first one filed strictly after the earliest rejection, at second precision; ties are
    broken by lowest application ID. The reapplication columns are null if there is no match within the window.
    """
    return customers.find_reapplications(tables.applications(spark, data_dir))


REAPPLICATION_AFTER_REJECTION_SQL = f"""
    WITH filings AS {FILINGS_SQL}
    SELECT rejected.customer_id, rejected.application_id, rejected.rejected_at,
        later.application_id AS next_application_id,
        date_diff('second', rejected.rejected_at, later.filed_at) AS wait_sec, later.approved AS next_approved
    FROM filings AS rejected
    LEFT JOIN filings AS later ON later.customer_id = rejected.customer_id
        AND later.filed_at > rejected.rejected_at AND later.filed_at <= rejected.rejected_at + INTERVAL 720 HOURS
    WHERE rejected.rejected_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY rejected.customer_id, rejected.application_id ORDER BY later.filed_at, later.application_id) = 1"""


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cohort retention, grouping customers by the month of their first application.

    One row per cohort and ``months_later`` offset with at least one application.
    Each application is counted once, in the month of its earliest valid timestamp.
    """
    return customers.compute_retention(tables.applications(spark, data_dir))


CUSTOMER_RETENTION_SQL = f"""
    WITH dated AS (
        SELECT customer_id, filed_at::DATE AS event_date, min(event_date) OVER (PARTITION BY customer_id) AS first_date
        FROM {FILINGS_SQL}),
    cohorts AS (
        SELECT strftime(first_date, '%Y-%m') AS cohort_month,
            date_diff('month', date_trunc('month', first_date), date_trunc('month', event_date))::INT AS months_later,
            count(DISTINCT customer_id) AS customers_count
        FROM dated GROUP BY ALL)
    SELECT *, customers_count / first(customers_count) OVER (PARTITION BY cohort_month ORDER BY months_later)
        AS retained_share
    FROM cohorts"""


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer IDs into connected components linked by shared applications.

    One row per customer. ``group_id`` is the lowest customer ID in the group; unlinked customers form singletons.
    """
    return build_identity_groups(tables.applications(spark, data_dir))


CUSTOMER_IDENTITY_GROUPS_SQL = """
    WITH RECURSIVE links AS (
        SELECT DISTINCT one.customer_id AS one_id, other.customer_id AS other_id
        FROM applications AS one JOIN applications AS other USING (application_id)
        WHERE one.customer_id != other.customer_id),
    reached(customer_id, start_id) AS (
        SELECT DISTINCT customer_id, customer_id FROM applications WHERE customer_id IS NOT NULL
        UNION
        SELECT other_id, start_id FROM reached JOIN links ON customer_id = one_id WHERE start_id < other_id)
    SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
    FROM (SELECT customer_id, min(start_id) AS group_id FROM reached GROUP BY ALL)"""


def inactive_customers_purge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge customers last active before ``RETAIN_FROM`` from three tables, and return a deletion report.

    One row per purged customer, with deleted row counts per table. Customers with no valid timestamp are retained.
    """
    flattened_path, output_dir = allocate_scratch_paths(spark, "flat", "purged")
    tables.read_flat_rows(spark, data_dir).write.parquet(flattened_path)
    applications_path, calls_path = (
        tables.get_table_path(spark, data_dir, name)
        for name in ("applications", "calls")
    )
    return purge_inactive(
        spark, applications_path, calls_path, flattened_path, RETAIN_FROM, output_dir
    )


INACTIVE_CUSTOMERS_PURGE_JOB_SQL = f"""
    SELECT customer_id, max(active_at) AS last_active_at,
        count(*) FILTER (kind = 'application') AS applications_deleted,
        count(*) FILTER (kind = 'call') AS calls_deleted, count(*) FILTER (kind = 'flat row') AS flat_rows_deleted
    FROM (
        SELECT customer_id, event_timestamp AS active_at, 'application' AS kind FROM {CLEANED_SQL}
        UNION ALL SELECT customer_id, called_at, 'call' FROM {TIMED_CALLS_SQL}
        UNION ALL SELECT customer_id, msg_timestamp, 'flat row' FROM {FLAT_ROWS_SQL})
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id HAVING last_active_at < '{RETAIN_FROM}'"""
