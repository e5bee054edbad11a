"""Reports on late messages and offset gaps in a message log. Partitions are scanned in parallel offset blocks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    greatest,
    lit,
    unix_micros,
)

from lendmill import schemas
from lendmill.functions import times
from lendmill.operators.ordered import with_running_aggregates_by_block
from lendmill.operators.skew import get_block_rows

_MICROS_PER_SECOND = 1_000_000


def compute_arrival_lag(messages: DataFrame) -> DataFrame:
    """Count out-of-order messages per partition and day, with their lag behind the maximum preceding timestamp."""
    sent_micros = unix_micros("msg_timestamp")
    scanned = _with_preceding_max(messages, sent_micros)
    lag = greatest(col("earlier") - sent_micros, lit(0))
    return scanned.groupBy(
        *schemas.LOG_PARTITION, times.utc_date(col("msg_timestamp")).alias("sent_date")
    ).agg(
        count("*").alias("messages_count"),
        count_if(lag > 0).alias("late_count"),
        count_if(lag > times.HOUR * _MICROS_PER_SECOND).alias("late_over_hour"),
        count_if(lag > times.DAY * _MICROS_PER_SECOND).alias("late_over_day"),
        call_function("div", F.max(lag), lit(1000)).alias("max_lag_ms"),
    )


def holes(messages: DataFrame) -> DataFrame:
    """Return each range of missing offsets between consecutive messages in a partition."""
    gap_start = col("earlier") + 1
    gap_end = col("msg_offset") - 1
    return (
        _with_preceding_max(messages, col("msg_offset"))
        .filter(gap_start <= gap_end)
        .select(
            *schemas.LOG_PARTITION,
            gap_start.alias("first_missing"),
            gap_end.alias("last_missing"),
            (gap_end - gap_start + 1).alias("missing_count"),
            col("msg_timestamp").alias("resumed_at"),
        )
    )


def _with_preceding_max(messages: DataFrame, value: Column) -> DataFrame:
    positions = messages.select(*schemas.LOG_ORDER)
    measures = {"earlier": (F.max, value)}
    return with_running_aggregates_by_block(
        positions,
        schemas.LOG_PARTITION,
        ["msg_offset"],
        measures,
        _offset_block(messages),
    )


def _offset_block(messages: DataFrame) -> Column:
    """Return each offset's block id. Offsets are unique within a partition, so block size is bounded."""
    return call_function(
        "div", col("msg_offset"), lit(get_block_rows(messages.sparkSession))
    )
