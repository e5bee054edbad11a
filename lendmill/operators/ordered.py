"""Running aggregates and as-of joins that stay parallel under heavy key skew.

A plain window sorts all rows of a key in one task. Here a hot key is split into consecutive blocks.
Each block is aggregated to one row, a window over those few rows computes each block's prefix (the
aggregate of all preceding blocks), and the full rows are windowed only within their block.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    desc,
    lit,
    monotonically_increasing_id,
    struct,
    unix_seconds,
    when,
)

from lendmill.operators.rows import prepend_key_hash, union_all
from lendmill.operators.skew import get_block_rows
from lendmill.scratch import materialize

# Output name -> (aggregate, input). The aggregate must be able to merge its own results (F.sum, F.min or F.max).
Measures = Mapping[str, tuple[Callable[[Column | str], Column], Column]]

_BLOCK, _INHERITED = "_block", "_inherited"


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Measures,
    busy: Column | None,
) -> DataFrame:
    """Add each measure, aggregated over the *preceding* rows of the same key; it is null for a key's first row.

    ``busy`` is the predicate from ``skew.detect_hot_keys``. Hot-key rows are globally sorted and split into
    fixed-size blocks, so even a burst of rows with the same timestamp is split. Null keys form one group.
    """
    null_block = lit(None).cast("long")
    if busy is None:
        return _scan(df.withColumn(_BLOCK, null_block), None, keys, order_by, measures)
    block = call_function(
        "div", monotonically_increasing_id(), lit(get_block_rows(df.sparkSession))
    )
    # A sort picks its range boundaries by random sampling, so materialize the blocks to keep their ids stable.
    hot_df = materialize(
        df.filter(busy).orderBy(*order_by).withColumn(_BLOCK, block), "blocks"
    )
    return _scan(
        hot_df.unionByName(df.filter(~busy).withColumn(_BLOCK, null_block)),
        hot_df,
        keys,
        order_by,
        measures,
    )


def with_running_aggregates_by_block(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Measures,
    block: Column,
) -> DataFrame:
    """Like ``with_running_aggregates``, for a few large keys whose ordering has natural blocks of bounded size.

    Ranges of unique offsets are one example. Rows are ordered by ``block``, then by ``order_by``.
    """
    blocked_df = df.withColumn(_BLOCK, block)
    return _scan(blocked_df, blocked_df, keys, order_by, measures)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    busy: Column | None,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Add a ``previous`` struct of the prior row's ``order_by`` and ``carried`` columns; null for a key's first row."""
    return with_running_aggregates(
        df, keys, order_by, {"previous": (F.max, struct(*order_by, *carried))}, busy
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    *,
    busy: Column | None,
    later: bool,
    same_second: bool,
    within_sec: int | None = None,
) -> DataFrame:
    """Join each ``left`` row to the nearest ``right`` row in time with the same key; unmatched rows get nulls.

    Searches forward if ``later`` is set, otherwise backward; ``same_second`` also allows matches in the same second.
    Ties go to the smallest ``right`` row, compared column by column. Apart from ``key``, the two sides must have
    different column names. They are unioned into one timeline, so no candidate pairs are generated.
    """
    value_columns = [name for name in right.columns if name != key]

    def build_sort_columns(
        df: DataFrame, time_column: str, sorts_first: bool
    ) -> dict[str, Column]:
        return {
            "_second": unix_seconds(time_column) * (-1 if later else 1),
            # The hash acts as a salt, so a sort can split rows with the same second across partitions.
            "_turn": F.hash(*df.columns)
            + lit(0 if sorts_first else 2**32).cast("long"),
        }

    valid_right = right.dropna(subset=[key, right_time])
    right_rows = valid_right.withColumns(
        build_sort_columns(valid_right, right_time, sorts_first=same_second)
    ).select(
        key,
        "_second",
        "_turn",
        struct((-col("_second")).alias("_back"), *value_columns).alias("_offer"),
    )
    left_rows = left.withColumns(
        build_sort_columns(left, left_time, sorts_first=not same_second)
    )
    measures = {"_match": (F.min, col("_offer"))}
    timeline = with_running_aggregates(
        union_all([left_rows, right_rows]), [key], ["_second", "_turn"], measures, busy
    )
    match = col("_match")
    if within_sec is not None:
        match = when(col("_second") + match["_back"] <= within_sec, match)
    joined = timeline.filter(col("_offer").isNull()).withColumn("_match", match)
    return joined.select(*left.columns, *(f"_match.{name}" for name in value_columns))


def _scan(
    blocked_df: DataFrame,
    hot_df: DataFrame | None,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Measures,
) -> DataFrame:
    """Compute running aggregates per block of ``blocked_df``, seeding blocks also in ``hot_df`` with their prefix."""

    def aggregate_preceding(
        partition_by: Sequence[Column | str], *ordering: Column | str
    ) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*ordering)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return {
            name: agg_fn(name).over(window) for name, (agg_fn, _) in measures.items()
        }

    values = {name: value for name, (_, value) in measures.items()}
    scanned = blocked_df.withColumn(_INHERITED, lit(False))
    if hot_df is not None:
        aggregates = (
            agg_fn(value).alias(name) for name, (agg_fn, value) in measures.items()
        )
        block_totals = hot_df.groupBy(*keys, _BLOCK).agg(*aggregates)
        prefixes = block_totals.withColumns(
            {**aggregate_preceding(keys, _BLOCK), _INHERITED: lit(True)}
        )
        scanned = union_all([scanned, prefixes])
        values = {
            name: when(col(_INHERITED), col(name)).otherwise(value)
            for name, value in values.items()
        }

    # Measure inputs often duplicate most of the row, so add them after repartitioning to keep the shuffle small.
    scanned = scanned.repartition(*keys, _BLOCK).withColumns(values)
    scanned = scanned.withColumns(
        aggregate_preceding(
            prepend_key_hash(*keys, _BLOCK), desc(_INHERITED), *order_by
        )
    )
    return scanned.filter(~col(_INHERITED)).drop(_BLOCK, _INHERITED)
