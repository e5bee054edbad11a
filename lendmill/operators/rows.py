"""DataFrame helpers shared across transformations."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, explode, struct, when, xxhash64


def with_column_evaluated_once(
    rows: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add an expensive column so that downstream filters do not re-evaluate it.

    Predicate pushdown inlines a regular column's expression into every filter on it, which would parse the
    same JSON string several times. The optimizer does not inline generator output.
    """
    return rows.withColumn(name, explode(array(expression)))


def prepend_key_hash(*keys: str) -> list[Column | str]:
    """Return the grouping keys preceded by their hash, to speed up sort-based aggregates and windows.

    Spark sorts on an eight-byte prefix of the first key and compares full rows only on a tie. The ids
    share a common prefix, so without the hash every prefix comparison would tie.
    """
    return [xxhash64(*keys), *keys]


def get_max_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Return the maximum row per key by ``order_by``, breaking ties on the remaining columns. Nulls sort lowest.

    This uses an aggregate instead of a window, so each task shuffles one row per key even for hot keys.
    ``aggregates`` are computed over all rows of each key and appended as columns.
    """
    sort_columns = [
        column if isinstance(column, str) else column.alias(f"_rank_{i}")
        for i, column in enumerate(order_by)
    ]
    sort_column_names = {column for column in order_by if isinstance(column, str)}
    tiebreakers = [
        name
        for name in rows.columns
        if name not in keys and name not in sort_column_names
    ]
    grouped = rows.groupBy(*prepend_key_hash(*keys)).agg(
        F.max(struct(*sort_columns, *tiebreakers)).alias("_greatest"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return grouped.select(
        *(name if name in keys else f"_greatest.{name}" for name in rows.columns),
        *aggregates,
    )


def changed_columns(old: Column, new: Column, field_names: Sequence[str]) -> Column:
    """Return the comma-separated ``field_names`` that differ between two structs, using null-safe equality."""
    return concat_ws(
        ",", *(when(~old[name].eqNullSafe(new[name]), name) for name in field_names)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named keys using null-safe equality. Supports inner and all left join types."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), join_conditions, how).drop(
        *right_keys.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
