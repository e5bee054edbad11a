"""Measure the impact of candidate reader settings by parsing each record both ways in a single pass."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct
from pyspark.sql.types import StructType

from lendmill.functions import csv_text, times
from lendmill.operators import events
from lendmill.operators.records import parse_typed_records
from lendmill.operators.rows import with_column_evaluated_once


def compare_csv_options(
    lines: DataFrame, schema: StructType, options: Mapping[str, str]
) -> DataFrame:
    """Count the values per column that would become non-null, become null or change with the CSV ``options``."""
    candidate_record = csv_text.split_record(col("line_text"), schema, options)
    records = with_column_evaluated_once(
        parse_typed_records(lines, schema), "_trial", candidate_record
    )
    candidates = {
        field.name: csv_text.cast_field(col("_trial")[field.name], field.dataType)
        for field in schema
    }
    return _summarise_impact(records, candidates)


def compare_time_format(messages: DataFrame, time_format: str) -> DataFrame:
    """Count the ``submitted_at`` values that would become non-null, become null or change with ``time_format``."""
    parsed = events.parse(
        messages,
        ["submitted_at"],
        added=[events.AddedField("as_sent", "submitted_at", "string")],
    )
    return _summarise_impact(
        parsed,
        {"submitted_at": times.parse_formatted_time(col("as_sent"), time_format)},
    )


def _summarise_impact(df: DataFrame, candidates: Mapping[str, Column]) -> DataFrame:
    def count_differences(name: str) -> Column:
        baseline = col(name)
        candidate = col("_tried")[name]
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("rows_count"),
            count_if(baseline.isNull() & candidate.isNotNull()).alias("gained_count"),
            count_if(baseline.isNotNull() & candidate.isNull()).alias("lost_count"),
            count_if(baseline != candidate).alias("changed_count"),
        )

    comparison = with_column_evaluated_once(
        df, "_tried", struct(*(value.alias(name) for name, value in candidates.items()))
    )
    return comparison.agg(
        array(*map(count_differences, candidates)).alias("columns")
    ).select(inline("columns"))
