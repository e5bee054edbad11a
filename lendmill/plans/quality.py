"""Data quality checks for delivered files, the application history and the message log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lendmill import schemas
from lendmill.jobs import applications as jobs
from lendmill.operators import offsets, profiling, quality, trials
from lendmill.operators.rows import union_all
from lendmill.plans import tables
from lendmill.plans.rules import SCORE_BAND_SQL
from lendmill.plans.sql_views import (
    APPLICATION_RECORDS_SQL,
    CLEANED_SQL,
    EVENTS_SQL,
    MESSAGES_SQL,
    TIMED_CALLS_SQL,
    csv_records_sql,
    valid_time_sql,
)
from lendmill.scratch import create_scratch_folder
from lendmill.sources import deliveries

TRIAL_CSV_OPTIONS = {
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
    "nullValue": "unknown",
}
TRIAL_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSS]XXX"


def applications_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the delivered CSV records into accepted and quarantined rows, and return the quarantined rows.

    ``reason`` is the first failed check, in the order ``field_count``, ``ill_typed``, ``no_id``, ``bad_time``.
    ``column_name`` is the first column with a type mismatch.
    """
    input_path = tables.get_table_path(spark, data_dir, "application_lines")
    return jobs.validate_applications(
        spark, input_path, create_scratch_folder(spark, "screened")
    )[jobs.QUARANTINE]


_FIRST_ILL_TYPED_SQL = " ".join(
    f"WHEN fields[{i}] != '' AND {name} IS NULL THEN '{name}'"
    for i, name in enumerate(schemas.APPLICATION.names, 1)
)
APPLICATIONS_CSV_REJECTS_SQL = f"""
    SELECT file_name, line_no, line_text,
        CASE WHEN len(fields) != 14 THEN 'field_count'
            WHEN column_name IS NOT NULL THEN 'ill_typed'
            WHEN application_id IS NULL THEN 'no_id'
            WHEN {valid_time_sql("event_time")} IS NULL THEN 'bad_time'
        END AS reason,
        column_name
    FROM (
        SELECT *, CASE WHEN len(fields) != 14 THEN NULL {_FIRST_ILL_TYPED_SQL} END AS column_name
        FROM {APPLICATION_RECORDS_SQL})
    WHERE reason IS NOT NULL"""


def applications_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the applications that violate each of eight data quality and lending rules.

    Returns one row per rule, even if it has no violations. An application may violate several rules. For a
    duplicate id, every row after the first counts as a violation.
    """
    return quality.count_application_violations(tables.applications(spark, data_dir))


APPLICATIONS_QUALITY_REPORT_SQL = f"""
    WITH counts AS (
        SELECT count(*) AS all_rows,
            count(*) - count(application_id) AS missing_id,
            count(application_id) - count(DISTINCT application_id) AS repeated_id,
            count(*) - count({valid_time_sql("event_time")}) AS bad_time,
            count(*) FILTER (credit_score NOT BETWEEN 300 AND 850) AS score_range,
            count(*) FILTER (risk_level != {SCORE_BAND_SQL}) AS risk_mismatch,
            count(*) FILTER (approved_amount > requested_amount) AS over_granted,
            count(*) FILTER (decision_status = 'rejected' AND approved_amount != 0) AS rejected_with_amount,
            count(*) FILTER ((decision_status = 'manual_review' OR risk_level = 'high')
                AND employee_review_flag IS NOT TRUE) AS review_skipped
        FROM applications)
    SELECT rule_name, violations, violations / nullif(all_rows, 0) AS violation_share
    FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE all_rows) INTO NAME rule_name VALUE violations)"""


def calls_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the calls that violate each of five data quality and call centre rules.

    Returns one row per rule, even if it has no violations. A call may violate several rules.
    """
    return quality.count_call_violations(tables.calls(spark, data_dir))


CALLS_QUALITY_REPORT_SQL = f"""
    WITH counts AS (
        SELECT count(*) AS all_rows,
            count(*) - count(customer_id) AS unknown_client,
            count(*) - count(called_at) AS bad_time,
            count(*) FILTER (duration_sec < 0) AS negative_duration,
            count(*) FILTER (call_status IS DISTINCT FROM 'answered' AND client_response != 'no_answer')
                AS response_without_answer,
            count(*) FILTER (call_status = 'answered' AND follow_up_required IS DISTINCT FROM
                coalesce(client_response IN ('interested', 'callback_requested', 'needs_more_info'), false))
                AS follow_up_mismatch
        FROM {TIMED_CALLS_SQL})
    SELECT rule_name, violations, violations / nullif(all_rows, 0) AS violation_share
    FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE all_rows) INTO NAME rule_name VALUE violations)"""


def daily_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the daily mart's row count with the dashboard's distinct application count for each day.

    ``mart_count`` equals ``chart_count`` plus the rows with a null id, the exact duplicates and the additional
    versions of each id.
    """
    return quality.reconcile_daily_counts(tables.applications(spark, data_dir))


DAILY_COUNT_RECONCILIATION_SQL = f"""
    SELECT ({valid_time_sql("event_time")})::DATE AS event_date,
        count(*) AS mart_count,
        count(DISTINCT application_id) AS chart_count,
        count(*) - count(application_id) AS null_id_rows,
        count(application_id) - count(DISTINCT whole_row) FILTER (application_id IS NOT NULL) AS repeated_rows,
        count(DISTINCT whole_row) FILTER (application_id IS NOT NULL) - count(DISTINCT application_id) AS extra_versions
    FROM applications AS whole_row
    GROUP BY event_date"""


def daily_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days with unusually low or high application volume for their weekday, e.g. due to a missing delivery.

    The baseline is the median of the previous four non-empty days on the same weekday. Every day of an outage is
    reported, up to the last day that has at least 10% of the typical daily volume.
    """
    return quality.detect_volume_anomalies(tables.applications(spark, data_dir))


DAILY_VOLUME_ALERTS_SQL = f"""
    WITH days AS (
        SELECT event_date AS day, count(*) AS volume FROM {CLEANED_SQL} WHERE event_date IS NOT NULL GROUP BY ALL),
    calendar AS (
        SELECT last_day, unnest(generate_series(first_day, last_day + 7, INTERVAL 1 DAY))::DATE AS event_date
        FROM (
            SELECT min(day) AS first_day,
                max(day) FILTER (10 * volume >= (SELECT sum(volume * volume) / sum(volume) FROM days)) AS last_day
            FROM days))
    SELECT event_date, coalesce(max(volume) FILTER (day = event_date), 0) AS rows_count,
        list_median(max_by(volume, day, 4) FILTER (day < event_date)) AS usual_count,
        if(rows_count < usual_count, 'low', 'high') AS alert
    FROM calendar JOIN days ON isodow(day) = isodow(event_date) AND day <= event_date
    GROUP BY event_date, last_day
    HAVING count(*) FILTER (day < event_date) >= 2 AND (event_date <= last_day OR rows_count > 0)
        AND abs(rows_count - usual_count) > 0.35 * usual_count + 3 * sqrt(usual_count)"""


def reader_settings_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-column impact of adopting ``TRIAL_CSV_OPTIONS`` and ``TRIAL_TIME_FORMAT``.

    The trial settings trim unquoted CSV fields, read ``unknown`` as null, allow milliseconds in timestamps and accept
    UTC offsets only as ``Z`` or ``+hh:mm``. A value is *gained* if it is non-null only with the trial settings, and
    *lost* if it is non-null only with the defaults.
    """
    lines = deliveries.read_lines(
        spark, tables.get_table_path(spark, data_dir, "application_lines")
    )
    impacts = {
        "application_lines": trials.compare_csv_options(
            lines, schemas.APPLICATION, TRIAL_CSV_OPTIONS
        ),
        "loan_messages": trials.compare_time_format(
            tables.messages(spark, data_dir, spread=True), TRIAL_TIME_FORMAT
        ),
    }
    return union_all(
        impact.select(lit(source).alias("source"), "*")
        for source, impact in impacts.items()
    )


def _impact_sql(source: str, column: str, baseline: str, trial: str) -> str:
    return f"""
    SELECT '{source}' AS source, '{column}' AS column_name, count(*) AS rows_count,
        count({trial}) FILTER ({baseline} IS NULL) AS gained_count, count({baseline}) FILTER ({trial} IS NULL) AS lost_count,
        count(*) FILTER ({baseline} != {trial}) AS changed_count
    FROM {source}_both_ways"""


_IMPACTS_SQL = [
    *(
        _impact_sql("application_lines", name, f"usual.{name}", f"trial.{name}")
        for name in schemas.APPLICATION.names
    ),
    _impact_sql("loan_messages", "submitted_at", "submitted_at", "trial"),
]
_TRIAL_RECORDS_SQL = csv_records_sql(
    "application_lines", schemas.APPLICATION, "trim(field, ' ')", null_text="unknown"
)
READER_SETTINGS_IMPACT_SQL = rf"""
    WITH application_lines_both_ways AS MATERIALIZED (
        SELECT usual, trial
        FROM {APPLICATION_RECORDS_SQL} AS usual JOIN {_TRIAL_RECORDS_SQL} AS trial USING (file_name, line_no)),
    loan_messages_both_ways AS (
        SELECT submitted_at, event->>'$.submitted_at' AS sent,
            CASE WHEN regexp_full_match(sent, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{{3}})?(Z|[+-]\d\d:\d\d)')
                THEN make_timestamp(epoch_us(
                    try_strptime(replace(sent, 'Z', '+00'), ['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M:%S.%g%z'])))
            END AS trial
        FROM {EVENTS_SQL})
    {" UNION ALL ".join(_IMPACTS_SQL)}"""


def applications_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each application column: null count, distinct count, range and share of the most frequent value."""
    return profiling.profile_columns(tables.applications(spark, data_dir, spread=True))


def _column_profile_sql(name: str, is_string: bool) -> str:
    length_expr, numeric_expr = (
        (f"length({name})", "NULL") if is_string else ("NULL", name)
    )
    return f"""
    SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
        nullif(max(copies), 0) / count(*) AS top_share,
        min({length_expr})::INT AS min_length, max({length_expr})::INT AS max_length,
        min({numeric_expr})::DOUBLE AS min_number, max({numeric_expr})::DOUBLE AS max_number
    FROM (SELECT {name}, count({name}) OVER (PARTITION BY {name}) AS copies FROM applications)
    HAVING count(*) > 0"""


APPLICATIONS_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    _column_profile_sql(field.name, field.dataType.typeName() == "string")
    for field in schemas.APPLICATION
)


def category_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category values that differ from a more frequent value only in case or surrounding spaces.

    These variants split a single category into several groups in a mart.
    """
    return profiling.find_spelling_variants(
        tables.applications(spark, data_dir), schemas.APPLICATION_CATEGORIES
    )


CATEGORY_SPELLING_VARIANTS_SQL = f"""
    SELECT column_name, variant, count(*) AS rows_count,
        first(variant) OVER (PARTITION BY column_name, lower(trim(variant, ' ')) ORDER BY rows_count DESC, variant)
            AS usual_value
    FROM (UNPIVOT applications ON {", ".join(schemas.APPLICATION_CATEGORIES)} INTO NAME column_name VALUE variant)
    GROUP BY column_name, variant
    QUALIFY variant != usual_value"""


def applications_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a copy of the applications with normalized timestamps and categories.

    Categories are mapped to their most frequent spelling, and timestamps in other unambiguous formats are converted
    to the standard format. ``repaired_columns`` lists the columns that changed.
    """
    return jobs.repair(
        spark,
        tables.get_table_path(spark, data_dir, "applications"),
        create_scratch_folder(spark, "repaired"),
    )


_ANY_TIME_FORM = r"^ *(?:(\d{4})-(\d\d)-(\d\d)|(\d\d)\.(\d\d)\.(\d{4}))(?:[ T](\d\d:\d\d)(?::(\d\d)(?:\.\d+)?)?)? *$"
_USUAL_SPELLINGS_SQL = ", ".join(
    f"coalesce((SELECT usual_value FROM variants WHERE column_name = '{name}' AND variant = {name}), {name}) AS {name}"
    for name in schemas.APPLICATION_CATEGORIES
)
APPLICATIONS_REPAIRED_SQL = f"""
    WITH variants AS ({CATEGORY_SPELLING_VARIANTS_SQL}),
    taken_apart AS (
        SELECT *, original,
            regexp_extract(event_time, '{_ANY_TIME_FORM}', ['y', 'm', 'd', 'd2', 'm2', 'y2', 'hm', 's']) AS part
        FROM applications AS original),
    rewritten AS (
        SELECT *, printf('%s-%s-%s %s:%s', part.y || part.y2, part.m || part.m2, part.d || part.d2,
            greatest(part.hm, '00:00'), greatest(part.s, '00')) AS mended
        FROM taken_apart),
    repaired AS (
        SELECT * EXCLUDE (part, mended) REPLACE (
            if({valid_time_sql("mended")} IS NULL, event_time, mended) AS event_time, {_USUAL_SPELLINGS_SQL})
        FROM rewritten)
    SELECT * EXCLUDE (original), concat_ws(',',
        {", ".join(f"if({name} != original.{name}, '{name}', NULL)" for name in schemas.APPLICATION.names)}
    ) AS repaired_columns
    FROM repaired"""


def loan_events_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in loan events, and whether the schema declares each field.

    Returns one row per field path (up to two levels deep) and type, with its message count and its first and last
    seen timestamps. Array elements are not inspected.
    """
    return quality.detect_schema_drift(tables.messages(spark, data_dir, spread=True))


LOAN_EVENTS_SCHEMA_DRIFT_SQL = f"""
    WITH outer_members AS (
        SELECT topic, msg_partition, msg_offset, msg_timestamp,
            unnest(json_keys(event)) AS field_path, unnest(json_extract(event, '$.*')) AS member
        FROM {EVENTS_SQL}),
    members AS (
        SELECT * FROM outer_members
        UNION ALL
        SELECT * REPLACE (
            field_path || '.' || unnest(json_keys(member)) AS field_path, unnest(json_extract(member, '$.*')) AS member)
        FROM outer_members WHERE json_type(member) = 'OBJECT')
    SELECT field_path,
        CASE WHEN json_type(member) = 'VARCHAR' THEN 'string'
            WHEN json_type(member) IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(json_type(member))
            ELSE 'number' END AS json_type,
        count(DISTINCT (topic, msg_partition, msg_offset)) AS messages_count,
        min(msg_timestamp) AS first_seen, max(msg_timestamp) AS last_seen,
        field_path IN ('application_id', 'customer', 'customer.customer_id', 'customer.region', 'loan', 'loan.amount',
            'loan.term_months', 'scoring', 'scoring.score', 'scoring.risk_level', 'documents', 'decision_status',
            'submitted_at') AS declared
    FROM members GROUP BY ALL"""


def loan_events_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and lag of out-of-order messages per partition and day.

    A message's lag is how far its timestamp is behind the latest timestamp at any lower offset in its partition.
    """
    return offsets.compute_arrival_lag(tables.messages(spark, data_dir))


LOAN_EVENTS_ARRIVAL_LAG_SQL = f"""
    SELECT topic, msg_partition, msg_timestamp::DATE AS sent_date, count(*) AS messages_count,
        count(*) FILTER (lag_us > 0) AS late_count,
        count(*) FILTER (lag_us > 3600e6) AS late_over_hour,
        count(*) FILTER (lag_us > 86400e6) AS late_over_day,
        max(lag_us) // 1000 AS max_lag_ms
    FROM (
        SELECT *, max(epoch_us(msg_timestamp)) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset)
            - epoch_us(msg_timestamp) AS lag_us
        FROM {MESSAGES_SQL})
    GROUP BY ALL"""


def message_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events in each partition that are not keyed by application id and so may be consumed out of order."""
    return quality.audit_message_keys(tables.messages(spark, data_dir, spread=True))


MESSAGE_KEY_AUDIT_SQL = f"""
    SELECT topic, msg_partition, count(*) AS events_count, count(*) - count(msg_key) AS unkeyed_count,
        count(*) FILTER (msg_key != encode(application_id)) AS miskeyed_count
    FROM {EVENTS_SQL} JOIN loan_messages USING (topic, msg_partition, msg_offset)
    WHERE application_id IS NOT NULL
    GROUP BY ALL"""
