"""Lifecycle analytics for streamed applications, from submission to decision."""

from pyspark.sql import DataFrame, SparkSession

from lendmill.operators import lifecycle
from lendmill.plans import tables
from lendmill.plans.sql_views import (
    CLEANED_SQL,
    EVENTS_SQL,
    FLAT_ROWS_SQL,
    LAST_EVENTS_SQL,
    LOG_ORDER_SQL,
    MESSAGES_SQL,
)

_DECISIONS_SQL = f"(SELECT * FROM {EVENTS_SQL} WHERE application_id IS NOT NULL AND decision_status IS NOT NULL)"


def decision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each application's decision status.

    Returns one row per run of consecutive events with the same status, in log order; reverting to an earlier status
    starts a new version. ``valid_to`` is the start of the next version, or null for the current one.
    """
    return lifecycle.build_decision_history(
        tables.read_loan_events(spark, data_dir, "decision_status")
    )


DECISION_HISTORY_SQL = f"""
    WITH changes AS (
        SELECT *, decision_status IS DISTINCT FROM
            lag(decision_status) OVER (PARTITION BY application_id ORDER BY {LOG_ORDER_SQL}) AS changed
        FROM {_DECISIONS_SQL}),
    runs AS (
        SELECT application_id, version_no, decision_status, min(msg_timestamp) AS valid_from, count(*) AS events_count
        FROM (
            SELECT *, count(*) FILTER (changed)
                OVER (PARTITION BY application_id ORDER BY {LOG_ORDER_SQL}) AS version_no
            FROM changes)
        GROUP BY ALL)
    SELECT application_id, version_no, decision_status, valid_from,
        lead(valid_from) OVER (PARTITION BY application_id ORDER BY version_no) AS valid_to,
        valid_to IS NULL AS is_current, events_count
    FROM runs"""


def review_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly percentiles of manual review turnaround time, for planning reviewer staffing.

    Turnaround is measured from entering manual review to the next status change, and is attributed to the month the
    review started. Open reviews are excluded.
    """
    return lifecycle.compute_review_turnaround(
        tables.read_loan_events(spark, data_dir, "decision_status")
    )


REVIEW_TURNAROUND_SQL = f"""
    SELECT strftime(valid_from, '%Y-%m') AS review_month, count(*) AS reviews_count,
        quantile_cont(seconds, 0.5) AS p50_sec, quantile_cont(seconds, 0.9) AS p90_sec,
        quantile_cont(seconds, 0.99) AS p99_sec, max(seconds) AS max_sec
    FROM (SELECT *, floor(epoch(valid_to)) - floor(epoch(valid_from)) AS seconds FROM ({DECISION_HISTORY_SQL}))
    WHERE decision_status = 'manual_review' AND NOT is_current
    GROUP BY ALL"""


def review_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of manual reviews still undecided after each hour, treating open reviews as right-censored.

    Returns one row per risk level and whole elapsed hour in which an application's first review was decided or
    censored. ``undecided_share`` is the Kaplan-Meier estimate.
    """
    return lifecycle.review_survival(
        tables.read_loan_events(
            spark, data_dir, "decision_status", "scoring_risk_level"
        )
    )


REVIEW_SURVIVAL_SQL = f"""
    WITH decisions AS {_DECISIONS_SQL},
    stays AS (
        SELECT scoring_risk_level, msg_timestamp AS started, (
            SELECT min(later.msg_timestamp) FROM decisions AS later
            WHERE later.application_id = review.application_id AND later.msg_timestamp >= review.msg_timestamp
                AND later.decision_status IN ('approved', 'rejected')) AS decided
        FROM (
            SELECT * FROM decisions WHERE decision_status = 'manual_review'
            QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY {LOG_ORDER_SQL}) = 1) AS review),
    waits AS (
        SELECT *, (floor(epoch(coalesce(decided, (SELECT max(msg_timestamp) FROM decisions))))
            - floor(epoch(started)))::BIGINT // 3600 AS hours_waited
        FROM stays),
    hours AS (
        SELECT DISTINCT scoring_risk_level, hours_waited,
            count(*) OVER (PARTITION BY scoring_risk_level ORDER BY hours_waited DESC) AS waiting_count,
            count(decided) OVER (PARTITION BY scoring_risk_level, hours_waited) AS decided_count
        FROM waits)
    SELECT *, product(1 - decided_count / waiting_count)
        OVER (PARTITION BY scoring_risk_level ORDER BY hours_waited) AS undecided_share
    FROM hours"""


def document_verification_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute verification time percentiles by document type, to identify processing bottlenecks.

    Verification time is measured per application, from the first message in which the document type is pending to
    the first in which it is verified.
    """
    return lifecycle.compute_verification_times(
        tables.read_loan_events(spark, data_dir, "documents")
    )


DOCUMENT_VERIFICATION_TIMES_SQL = f"""
    WITH checks AS (
        SELECT document_type, min(msg_timestamp) FILTER (document_status = 'pending') AS pending,
            min(msg_timestamp) FILTER (document_status = 'verified') AS verified,
            floor(epoch(verified)) - floor(epoch(pending)) AS seconds
        FROM {FLAT_ROWS_SQL} WHERE application_id IS NOT NULL GROUP BY application_id, document_type)
    SELECT document_type, count(*) AS verified_count,
        quantile_cont(seconds, 0.5) AS p50_sec, quantile_cont(seconds, 0.9) AS p90_sec,
        quantile_cont(seconds, 0.99) AS p99_sec, max(seconds) AS max_sec
    FROM checks WHERE verified > pending GROUP BY ALL"""


def document_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing and unverified document types for each application.

    Uses only the latest event per application. Each of the four known types is listed as missing, listed as
    unverified or counted as verified.
    """
    return lifecycle.document_completeness(
        tables.read_loan_events(spark, data_dir, "decision_status", "documents")
    )


DOCUMENT_COMPLETENESS_SQL = f"""
    SELECT application_id, decision_status,
        coalesce(string_agg(known, ',' ORDER BY known) FILTER (NOT present), '') AS missing_types,
        coalesce(string_agg(known, ',' ORDER BY known) FILTER (present AND NOT verified), '') AS unverified_types,
        (count(*) FILTER (verified))::INT AS verified_count
    FROM (
        SELECT *, coalesce(list_contains([item.type FOR item IN documents], known), false) AS present,
            coalesce(list_contains([item.type FOR item IN documents IF item.status = 'verified'], known), false)
                AS verified
        FROM (
            SELECT *, unnest(['bank_statement', 'employment_contract', 'income_statement', 'passport']) AS known
            FROM {LAST_EVENTS_SQL}))
    GROUP BY application_id, decision_status"""


def manual_review_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the end-of-day manual review backlog as an application count and total loan amount.

    Returns one row per day with messages. An application is in the backlog if its latest event as of that day has
    status ``manual_review``, and its amount is taken from that event.
    """
    events = tables.read_loan_events(spark, data_dir, "decision_status", "loan_amount")
    return lifecycle.compute_manual_review_backlog(
        tables.messages(spark, data_dir), events
    )


MANUAL_REVIEW_BACKLOG_SQL = f"""
    WITH waits AS (
        SELECT application_id, loan_amount, msg_timestamp::DATE AS since,
            lead(msg_timestamp::DATE, 1, 'infinity')
                OVER (PARTITION BY application_id ORDER BY {LOG_ORDER_SQL}) AS ended
        FROM {_DECISIONS_SQL}
        QUALIFY decision_status = 'manual_review')
    SELECT backlog_date, count(application_id) AS waiting_count, coalesce(sum(loan_amount), 0)::BIGINT AS waiting_amount
    FROM (SELECT DISTINCT msg_timestamp::DATE AS backlog_date FROM {MESSAGES_SQL})
    LEFT JOIN waits ON since <= backlog_date AND backlog_date < ended
    GROUP BY ALL"""


def batch_stream_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare batch and streamed applications by region and risk level.

    Batch metrics use every row, while stream metrics use the latest event per application. A source with no rows in
    a group has a zero count and null rates.
    """
    events = tables.read_loan_events(
        spark,
        data_dir,
        "region_code",
        "scoring_risk_level",
        "decision_status",
        "loan_amount",
    )
    return lifecycle.compare_with_batch(tables.applications(spark, data_dir), events)


BATCH_STREAM_COMPARISON_SQL = f"""
    SELECT region_code, risk_level,
        count(*) FILTER (batch) AS batch_count, count(*) FILTER (NOT batch) AS stream_count,
        avg(approved) FILTER (batch) AS batch_approval_rate, avg(approved) FILTER (NOT batch) AS stream_approval_rate,
        favg(amount) FILTER (batch) AS batch_avg_amount, favg(amount) FILTER (NOT batch) AS stream_avg_amount
    FROM (
        SELECT true AS batch, region_code, risk_level, is_approved AS approved, requested_amount AS amount
        FROM {CLEANED_SQL}
        UNION ALL
        SELECT false, region_code, scoring_risk_level, if(decision_status = 'approved', 1, 0), coalesce(loan_amount, 0)
        FROM {LAST_EVENTS_SQL})
    GROUP BY ALL"""
