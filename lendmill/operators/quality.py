"""Data quality checks: malformed CSV records, rule violations, count reconciliation and event schema drift."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count_distinct,
    count_if,
    explode,
    flatten,
    greatest,
    inline,
    lead,
    least,
    lit,
    map_entries,
    map_from_arrays,
    parse_json,
    percentile,
    pmod,
    schema_of_variant,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
)
from pyspark.sql.types import StringType

from lendmill import schemas
from lendmill.functions import csv_text, json_text, rules, times
from lendmill.functions.identifiers import client_to_customer_id
from lendmill.operators import events
from lendmill.operators.applications import filter_valid_event_times, with_event_times
from lendmill.operators.records import split_lines
from lendmill.operators.rows import with_column_evaluated_once


def screen_applications(lines: DataFrame) -> DataFrame:
    """Parse ``lines`` into typed application records and flag those that a typed read would silently corrupt.

    ``reason`` is null for a valid record. ``column_name`` is the first column with an invalid value for its type.
    """
    type_errors = [
        when(csv_text.is_invalid_for_type(col(field.name), field.dataType), field.name)
        for field in schemas.APPLICATION
        if field.dataType != StringType()
    ]
    has_wrong_field_count = col(csv_text.MISCOUNTED).isNotNull()
    reason = (
        when(has_wrong_field_count, "field_count")
        .when(col("column_name").isNotNull(), "ill_typed")
        .when(col("application_id").isNull(), "no_id")
        .when(times.parse_plain_time(col("event_time")).isNull(), "bad_time")
    )
    first_invalid_column = when(~has_wrong_field_count, coalesce(*type_errors))
    fields = split_lines(lines, schemas.APPLICATION).withColumn(
        "column_name", first_invalid_column
    )
    return fields.select(
        *schemas.LINE.names,
        reason.alias("reason"),
        "column_name",
        *csv_text.typed_fields(schemas.APPLICATION)
    )


def count_application_violations(applications: DataFrame) -> DataFrame:
    """Return the count and share of applications that violate each data quality or lending rule."""
    duplicate_count = F.count("application_id") - count_distinct("application_id")
    # Aggregate separately so that the distinct count shuffles only ids and counts.
    row_violations = _summarise_violations(
        applications,
        {
            name: count_if(is_violated)
            for name, is_violated in _application_checks().items()
        },
    )
    return row_violations.union(
        _summarise_violations(applications, {"repeated_id": duplicate_count})
    )


def count_call_violations(calls: DataFrame) -> DataFrame:
    """Return the count and share of calls that violate each data quality or call centre rule."""
    return _summarise_violations(
        calls,
        {name: count_if(is_violated) for name, is_violated in _call_checks().items()},
    )


def audit_message_keys(messages: DataFrame) -> DataFrame:
    """Count the events per log partition whose message key is missing or differs from their application id.

    The log only preserves the order of an application's events if they are all keyed by its id.
    """
    key = col("msg_key").cast("string")
    application_id = col("application_id")
    return (
        events.decode(messages, ["application_id"])
        .filter(application_id.isNotNull())
        .groupBy(*schemas.LOG_PARTITION)
        .agg(
            F.count("*").alias("events_count"),
            count_if(key.isNull()).alias("unkeyed_count"),
            count_if(key != application_id).alias("miskeyed_count"),
        )
    )


def reconcile_daily_counts(applications: DataFrame) -> DataFrame:
    """Break down the daily gap between row count and distinct ids into null ids, duplicates and extra versions."""
    has_id = col("application_id").isNotNull()
    distinct_rows = with_event_times(
        applications.groupBy(*schemas.APPLICATION.names).count()
    )
    counts_per_id = distinct_rows.groupBy("event_date", "application_id").agg(
        F.sum("count").alias("rows"), F.count("*").alias("versions")
    )
    return counts_per_id.groupBy("event_date").agg(
        F.sum("rows").alias("mart_count"),
        F.count("application_id").alias("chart_count"),
        F.sum(when(has_id, 0).otherwise(col("rows"))).alias("null_id_rows"),
        F.sum(when(has_id, col("rows") - col("versions")).otherwise(0)).alias(
            "repeated_rows"
        ),
        F.sum(when(has_id, col("versions") - 1).otherwise(0)).alias("extra_versions"),
    )


def detect_volume_anomalies(
    applications: DataFrame, weeks: int = 4, tolerance: float = 0.35
) -> DataFrame:
    """Return the days whose row count is far below or above the baseline for their weekday.

    The baseline is the median of the last ``weeks`` non-empty days on the same weekday. This detects missing and
    duplicate loads, and every day of an outage of any length. A baseline needs at least two earlier days, and a
    count may deviate from it by the relative ``tolerance`` plus three Poisson standard deviations.
    The history ends on the last day with at least a tenth of the typical daily volume, so a few future-dated rows
    do not create a false outage. In the following week, only non-empty days are evaluated.
    """
    day = col("day")
    count = col("count")
    baseline_count = col("usual_count")
    daily_counts = (
        filter_valid_event_times(applications)
        .groupBy(unix_date("event_date").alias("day"))
        .count()
    )
    global_window = Window.partitionBy()
    weekday_window = Window.partitionBy(pmod(day, 7)).orderBy(day)
    trailing_window = weekday_window.rowsBetween(1 - weeks, 0)
    typical_count = F.sum(F.pow(count, 2)).over(global_window) / F.sum(count).over(
        global_window
    )
    # Each day's baseline applies to the same weekday in later weeks, up to and including the next non-empty one.
    baselines = daily_counts.withColumn(
        "is_substantial", count >= typical_count / 10
    ).select(
        day,
        F.max(when(col("is_substantial"), day)).over(global_window).alias("last_day"),
        percentile(count, 0.5).over(trailing_window).alias("usual_count"),
        F.count("*").over(trailing_window).alias("known_days"),
        lead(day).over(weekday_window).alias("next_day"),
        lead(count).over(weekday_window).alias("next_count"),
    )
    baseline_end_day = greatest(day, least("next_day", col("last_day") + 7))
    evaluated_days = (
        baselines.filter("known_days >= 2")
        .withColumn("judged_day", explode(sequence(day, baseline_end_day, lit(7))))
        .filter(
            "judged_day > day AND (judged_day <= last_day OR judged_day = next_day)"
        )
        .selectExpr(
            "date_from_unix_date(judged_day) AS event_date",
            "if(judged_day = next_day, next_count, 0) AS rows_count",
            "usual_count",
        )
    )
    deviation = col("rows_count") - baseline_count
    anomalies = evaluated_days.filter(
        F.abs(deviation) > tolerance * baseline_count + 3 * sqrt(baseline_count)
    )
    return anomalies.withColumn("alert", when(deviation < 0, "low").otherwise("high"))


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Report the message count and first and last seen times per field path and JSON type, two levels deep.

    Messages have few distinct schemas, so they are counted per inferred schema and field paths are extracted
    from one example of each.
    """
    payload = col("payload")
    parsed_json = col("sealed")
    msg_timestamp = col("msg_timestamp")
    payloads = messages.select(events.payload_text().alias("payload"), msg_timestamp)
    parsed = with_column_evaluated_once(
        payloads.filter(json_text.starts_with_brace(payload)),
        "sealed",
        json_text.parse_with_sentinel(payload),
    )
    schema_stats = (
        parsed.filter(json_text.is_valid_json(parsed_json, payload))
        .groupBy(schema_of_variant(json_text.extract_json_value(parsed_json)))
        .agg(
            F.count("*").alias("messages_count"),
            F.min(msg_timestamp).alias("first_seen"),
            F.max(msg_timestamp).alias("last_seen"),
            any_value(payload).alias("example"),
        )
    )
    declared_paths = {*events.EVENT_PATHS.values(), *schemas.LOAN_EVENT.names}
    return (
        schema_stats.select(
            "messages_count",
            "first_seen",
            "last_seen",
            inline(_extract_typed_paths(parse_json("example"))),
        )
        .groupBy("field_path", "json_type")
        .agg(
            F.sum("messages_count").alias("messages_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("declared", col("field_path").isin(sorted(declared_paths)))
    )


def _extract_typed_paths(event: Column) -> Column:
    def build_typed_path(path: Column, value: Column) -> Column:
        return struct(
            path.alias("field_path"), json_text.json_type(value).alias("json_type")
        )

    def expand_field(parent: Column) -> Column:
        parent_path = array(build_typed_path(parent["key"], parent["value"]))
        child_paths = transform(
            map_entries(json_text.json_object_to_map(parent["value"])),
            lambda child: build_typed_path(
                concat_ws(".", parent["key"], child["key"]), child["value"]
            ),
        )
        return coalesce(concat(parent_path, child_paths), parent_path)

    return array_distinct(
        flatten(
            transform(map_entries(json_text.json_object_to_map(event)), expand_field)
        )
    )


def _summarise_violations(
    df: DataFrame, violation_counts: Mapping[str, Column]
) -> DataFrame:
    counts_by_rule = map_from_arrays(
        lit(list(violation_counts)), array(*violation_counts.values())
    )
    aggregated = df.agg(counts_by_rule.alias("violations"), F.count("*").alias("rows"))
    exploded = aggregated.select(
        explode("violations").alias("rule_name", "violations"), "rows"
    )
    return exploded.select(
        "rule_name",
        "violations",
        try_divide("violations", "rows").alias("violation_share"),
    )


def _application_checks() -> dict[str, Column]:
    score = col("credit_score")
    risk = col("risk_level")
    decision = col("decision_status")
    return {
        "missing_id": col("application_id").isNull(),
        "bad_time": times.parse_plain_time(col("event_time")).isNull(),
        "score_range": ~rules.is_score_in_range(score),
        "risk_mismatch": risk != rules.risk_band(score),
        "over_granted": col("approved_amount") > col("requested_amount"),
        "rejected_with_amount": (decision == "rejected")
        & (col("approved_amount") != 0),
        "review_skipped": rules.is_review_mandatory(decision, risk)
        & ~col("employee_review_flag").eqNullSafe(True),
    }


def _call_checks() -> dict[str, Column]:
    status = col("call_status")
    response = col("client_response")
    follow_up_flag = col("follow_up_required")
    return {
        "unknown_client": client_to_customer_id(col("client_id")).isNull(),
        "bad_time": times.parse_plain_time(col("call_time")).isNull(),
        "negative_duration": col("duration_sec") < 0,
        "response_without_answer": response
        != rules.normalize_call_response(status, response),
        "follow_up_mismatch": ~follow_up_flag.eqNullSafe(
            rules.follow_up_required(status, response, follow_up_flag)
        ),
    }
