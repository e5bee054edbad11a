"""Marketing calls table: primary key validation, change detection for upserts and post-load checks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    grouping,
    lit,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from lendmill import schemas
from lendmill.operators.rows import get_max_row_per_key, union_all

PRIMARY_KEY = "call_id"
_NON_KEY_COLUMNS = [name for name in schemas.CALL.names if name != PRIMARY_KEY]


def row_count(calls: DataFrame) -> DataFrame:
    """Return the number of calls as a single row."""
    return calls.agg(count("*").alias("rows_count"))


def time_range(calls: DataFrame) -> DataFrame:
    """Return the min and max ``call_time``, compared as strings so that malformed values are included."""
    return calls.agg(
        F.min("call_time").alias("min_call_time"),
        F.max("call_time").alias("max_call_time"),
    )


def by_region(calls: DataFrame) -> DataFrame:
    """Count calls per region, sorted by count descending."""
    return count_calls_by(calls, "region_code")


def by_status(calls: DataFrame) -> DataFrame:
    """Return the call count and average duration per status, sorted by count descending."""
    return count_calls_by(
        calls, "call_status", avg("duration_sec").alias("avg_duration_sec")
    )


def count_calls_by(calls: DataFrame, column: str, *aggregates: Column) -> DataFrame:
    """Return the call count and extra ``aggregates`` per ``column`` value, sorted by count descending, then by value."""
    counts = calls.groupBy(column).agg(count("*").alias("calls_count"), *aggregates)
    return counts.orderBy(desc("calls_count"), column)


def preview(calls: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return the first ``num_rows`` calls in primary key order."""
    return calls.orderBy(PRIMARY_KEY).limit(num_rows)


LOAD_CHECKS = {
    "row_count": row_count,
    "time_range": time_range,
    "by_region": by_region,
    "by_status": by_status,
}


def build_load_profile(calls: DataFrame) -> DataFrame:
    """Compute all ``LOAD_CHECKS`` in a single scan. The ``section`` column identifies each row's check."""
    group_cols = ["region_code", "call_status"]
    section = col("section")
    partial_aggs = calls.groupBy(*group_cols).agg(
        count("*").alias("calls"),
        F.min("call_time").alias("earliest"),
        F.max("call_time").alias("latest"),
        F.sum("duration_sec").alias("seconds"),
        count("duration_sec").alias("timed"),
    )
    # Grouping sets produce no grand total for empty input, so add a zero-count row.
    partial_aggs = union_all(
        [partial_aggs, calls.sparkSession.range(0, 1, 1, 1).toDF("calls")]
    )
    sections = (
        when(grouping("region_code") == 0, lit(["by_region"]))
        .when(grouping("call_status") == 0, lit(["by_status"]))
        .otherwise(lit(["row_count", "time_range"]))
    )
    totals = partial_aggs.groupingSets(
        [[], *([name] for name in group_cols)], *group_cols
    ).agg(
        sections.alias("sections"),
        F.sum("calls").alias("calls"),
        F.min("earliest").alias("earliest"),
        F.max("latest").alias("latest"),
        try_divide(F.sum("seconds"), F.sum("timed")).alias("mean"),
    )
    is_grouped = section.isin("by_region", "by_status")
    return (
        totals.withColumn("section", explode("sections"))
        .filter(~is_grouped | (col("calls") > 0))
        .select(
            section,
            when(section == "row_count", col("calls")).alias("rows_count"),
            when(section == "time_range", col("earliest")).alias("min_call_time"),
            when(section == "time_range", col("latest")).alias("max_call_time"),
            *group_cols,
            when(is_grouped, col("calls")).alias("calls_count"),
            when(section == "by_status", col("mean")).alias("avg_duration_sec"),
        )
    )


def build_check_report(profile: DataFrame, calls: DataFrame) -> DataFrame:
    """Combine ``build_load_profile`` output with the ``preview`` keys, numbering each check's rows in its sort order."""
    preview_keys = preview(calls.select(PRIMARY_KEY)).withColumn(
        "section", lit("preview")
    )
    combined = union_all([profile, preview_keys]).withColumns(
        {
            "item": coalesce(PRIMARY_KEY, "region_code", "call_status"),
            "calls_count": coalesce("rows_count", "calls_count"),
        }
    )
    row_no = row_number().over(
        Window.partitionBy("section").orderBy(desc("calls_count"), "item")
    )
    metric_cols = "calls_count", "min_call_time", "max_call_time", "avg_duration_sec"
    return combined.select(
        col("section").alias("check_name"),
        row_no.cast("long").alias("row_no"),
        "item",
        *metric_cols,
    )


def split_profile(profile: DataFrame, calls: DataFrame) -> dict[str, DataFrame]:
    """Split a stored load profile of ``calls`` into one DataFrame per check, with that check's columns and sort order."""
    sorted_profile = profile.orderBy(desc("calls_count"), *profile.columns)
    return {
        name: sorted_profile.filter(col("section") == name).select(
            *check(calls).columns
        )
        for name, check in LOAD_CHECKS.items()
    }


def find_invalid_keys(calls: DataFrame, *group_cols: str) -> DataFrame:
    """Return null and duplicate keys with their row ``count``, checking each ``group_cols`` group separately."""
    return (
        calls.groupBy(*group_cols, PRIMARY_KEY)
        .count()
        .filter(col(PRIMARY_KEY).isNull() | (col("count") > 1))
    )


def refused_files(records: DataFrame) -> DataFrame:
    """Return the input files that violate the primary key, with the ``reason`` and violation counts."""
    null_key_count = when(col(PRIMARY_KEY).isNull(), col("count")).otherwise(0)
    invalid_files = (
        find_invalid_keys(records, "file_name")
        .groupBy("file_name")
        .agg(
            F.sum(null_key_count).alias("null_keys"),
            count(PRIMARY_KEY).alias("repeated_keys"),
        )
    )
    reasons = when(col("null_keys") > 0, "null_key"), when(
        col("repeated_keys") > 0, "repeated_key"
    )
    return invalid_files.withColumn("reason", concat_ws(",", *reasons))


def find_key_violations(
    files: DataFrame, records: DataFrame, calls: DataFrame
) -> DataFrame:
    """Count null, duplicate, conflicting and existing keys for each ``file_name`` in ``files``, and flag loadable files."""
    values = struct(*_NON_KEY_COLUMNS)
    key_count = col("copies")
    has_key = col(PRIMARY_KEY).isNotNull()
    per_key = records.groupBy("file_name", PRIMARY_KEY).agg(
        count("*").alias("copies"), (F.min(values) != F.max(values)).alias("differ")
    )
    joined = per_key.join(
        calls.select(PRIMARY_KEY, lit(True).alias("stored")), PRIMARY_KEY, "left"
    )
    per_file = union_all([joined, files.select("file_name")]).groupBy("file_name")
    return per_file.agg(
        zeroifnull(F.sum(key_count)).alias("records_count"),
        zeroifnull(F.sum(when(~has_key, key_count))).alias("null_keys"),
        count_if(has_key & (key_count > 1)).alias("repeated_keys"),
        count_if(has_key & col("differ")).alias("conflicting_keys"),
        count("stored").alias("existing_keys"),
    ).withColumn("loadable", (col("null_keys") == 0) & (col("repeated_keys") == 0))


def get_latest_records(records: DataFrame, *order_cols: str) -> DataFrame:
    """Return the nine call columns of the latest record for each non-null key, according to ``order_cols``."""
    keyed_records = records.filter(col(PRIMARY_KEY).isNotNull()).select(
        *schemas.CALL.names, *order_cols
    )
    return get_max_row_per_key(keyed_records, [PRIMARY_KEY], order_cols).drop(
        *order_cols
    )


def detect_changes(incoming: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the new or changed incoming calls, with ``change_type`` set to ``inserted`` or ``updated``."""
    values = struct(*_NON_KEY_COLUMNS)
    # Semi-join first so that a small batch can be compared without shuffling the target table.
    existing = calls.join(
        incoming.select(PRIMARY_KEY), PRIMARY_KEY, "left_semi"
    ).select(PRIMARY_KEY, values.alias("stored"))
    change_type = when(col("stored").isNull(), "inserted").when(
        values != col("stored"), "updated"
    )
    compared = incoming.join(existing, PRIMARY_KEY, "left").withColumn(
        "change_type", change_type
    )
    return compared.filter(col("change_type").isNotNull()).drop("stored")
