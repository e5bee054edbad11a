"""Column profiling for any table. Value counts are computed first, so frequent values do not cause skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    first,
    length,
    lit,
    lower,
    stack,
    trim,
    when,
)
from pyspark.sql.types import StringType


def count_values(df: DataFrame) -> DataFrame:
    """Compute ``rows_count`` per ``column_name`` and value in one scan. Strings go in ``text``, others in ``number``."""
    stack_args = []
    for field in df.schema:
        value = col(field.name)
        is_text = isinstance(field.dataType, StringType)
        text, number = (value, lit(None)) if is_text else (lit(None), value)
        stack_args += [lit(field.name), text.cast("string"), number.cast("double")]
    unpivoted = df.select(
        stack(lit(len(df.columns)), *stack_args).alias("column_name", "text", "number")
    )
    return unpivoted.groupBy(*unpivoted.columns).agg(F.count("*").alias("rows_count"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, distinct count, range and ``top_share`` (share of its most frequent value).

    A high ``top_share`` in an id column indicates a hot key. Booleans are treated as 0 and 1.
    """
    count = col("rows_count")
    is_not_null = col("text").isNotNull() | col("number").isNotNull()
    return (
        count_values(df)
        .groupBy("column_name")
        .agg(
            F.sum(when(is_not_null, 0).otherwise(count)).alias("null_count"),
            count_if(is_not_null).alias("distinct_count"),
            (F.max(when(is_not_null, count)) / F.sum(count)).alias("top_share"),
            F.min(length("text")).alias("min_length"),
            F.max(length("text")).alias("max_length"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
        )
    )


def find_spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find values that differ from the most frequent spelling, ``usual_value``, only in case or surrounding spaces.

    Strings are compared exactly, so each variant forms a separate group in every mart. Ties go to the smallest value.
    """
    variant_window = Window.partitionBy("column_name", lower(trim("text"))).orderBy(
        desc("rows_count"), "text"
    )
    counts = count_values(df.select(*columns)).select(
        "column_name",
        col("text").alias("variant"),
        "rows_count",
        first("text").over(variant_window).alias("usual_value"),
    )
    return counts.filter("variant != usual_value")
