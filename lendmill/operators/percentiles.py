"""Exact percentiles for groups of any size.

Spark's ``percentile`` collects a group's distinct values in one task. Here they stay distributed: a
cumulative count gives each value its rank range, and only the values at the target ranks are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, least, when, zeroifnull

from lendmill.operators.ordered import with_running_aggregates
from lendmill.operators.rows import union_all
from lendmill.operators.skew import detect_hot_keys
from lendmill.scratch import materialize

PERCENTILES = (50, 90, 99)


def compute_duration_percentiles(
    df: DataFrame, keys: Sequence[str], duration_sec: Column, count_name: str
) -> DataFrame:
    """Compute each key's duration count (as ``count_name``), linearly interpolated ``PERCENTILES`` and ``max_sec``."""
    durations = df.select(*keys, duration_sec.cast("double").alias("seconds")).filter(
        "seconds IS NOT NULL"
    )
    histogram = materialize(durations.groupBy(*keys, "seconds").count(), "histogram")

    # Group size rows have null ``seconds`` and sort first, so a running max propagates them without a skewed join.
    group_sizes = histogram.groupBy(*keys).agg(F.sum("count").alias(count_name))
    measures = {"below": (F.sum, col("count")), count_name: (F.max, col(count_name))}
    ranked = with_running_aggregates(
        union_all([histogram, group_sizes]),
        keys,
        ["seconds"],
        measures,
        detect_hot_keys(histogram, keys),
    )

    def get_value_at(rank: Column) -> Column:
        return F.max(when(zeroifnull("below") <= rank, col("seconds")))

    def interpolate_percentile(percent: int) -> Column:
        rank = (col(count_name) - 1) * percent / 100
        lower = get_value_at(floor(rank))
        upper = get_value_at(ceil(rank))
        return least(lower + (upper - lower) * (rank - floor(rank)), upper).alias(
            f"p{percent}_sec"
        )

    grouped = ranked.filter("seconds IS NOT NULL").groupBy(*keys, count_name)
    return grouped.agg(
        *map(interpolate_percentile, PERCENTILES), F.max("seconds").alias("max_sec")
    )
