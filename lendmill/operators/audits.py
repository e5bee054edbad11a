"""Reconciliation checks between two tables, and between the flat table and its source log.

Both sides are unioned and aggregated rather than joined, so any number of duplicate rows is also detected.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from lendmill import schemas
from lendmill.functions.identifiers import row_checksum
from lendmill.operators import events
from lendmill.operators.rows import changed_columns, prepend_key_hash, union_all
from lendmill.operators.skew import look_up
from lendmill.scratch import materialize


def diff_by_key(
    before: DataFrame, after: DataFrame, keys: Sequence[str], num_buckets: int = 16_384
) -> DataFrame:
    """Return each key whose rows differ, with its ``change_type``: ``inserted``, ``deleted`` or ``updated``.

    ``changed_columns`` lists the updated columns. An added duplicate counts as inserted, and comparisons are
    null-safe. Keys are first hashed into ``num_buckets`` buckets, and only rows in buckets with mismatched
    checksums are shuffled, so comparing identical or near-identical tables costs little more than scanning them.
    """
    if dict(before.dtypes) != dict(after.dtypes):
        raise ValueError(
            f"The tables have different columns: {dict(before.dtypes)} and {dict(after.dtypes)}"
        )
    if not keys or not set(keys) <= set(before.columns):
        raise ValueError(
            f"The keys {list(keys)} must be among the columns {before.columns}"
        )

    sign, delta = col("_sign"), col("_surplus")
    signed = before.withColumn("_sign", lit(-1)).unionByName(
        after.withColumn("_sign", lit(1))
    )
    signed = signed.withColumn("_bucket", pmod(xxhash64(*keys), lit(num_buckets)))
    checksum_deltas = signed.groupBy("_bucket").agg(
        F.sum(sign * row_checksum(before.columns)).alias("_surplus")
    )
    mismatched_buckets = materialize(
        checksum_deltas.filter(delta != 0).select("_bucket"), "buckets"
    )

    candidates = look_up(signed, mismatched_buckets, ["_bucket"], "left_semi")
    unmatched = (
        candidates.groupBy(*before.columns)
        .agg(F.sum(sign).alias("_surplus"))
        .filter(delta != 0)
    )
    row = struct(*before.columns)
    old = col("_old")
    new = col("_new")
    changes = unmatched.groupBy(*prepend_key_hash(*keys)).agg(
        F.max(when(delta < 0, row)).alias("_old"),
        F.max(when(delta > 0, row)).alias("_new"),
    )
    return changes.select(
        *keys,
        when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
        .alias("change_type"),
        when(
            old.isNotNull() & new.isNotNull(), changed_columns(old, new, before.columns)
        ).alias("changed_columns"),
    )


def audit_flat_table(messages: DataFrame, flat_table: DataFrame) -> DataFrame:
    """Check, per log partition, that the flat table contains each event exactly once.

    An event is *missing* if it has no rows in the table, including when the stream has not read it yet, and
    *miscounted* if it has too few or too many. ``replay_from`` is the lowest missing or miscounted offset.
    *Unlogged* messages exist only in the table, for example after the broker's retention period has expired.
    """
    position_columns = list(schemas.LOG_POSITION)
    expected_count = col("due")
    actual_count = col("stored")
    rows_per_event = greatest(events.documents_count(col("documents")), lit(1))
    expected = events.parse(messages, ["documents"]).select(
        *position_columns, rows_per_event.alias("due")
    )
    actual = (
        flat_table.select(*events.FLAT_POSITION_COLUMNS)
        .toDF(*position_columns)
        .withColumn("stored", lit(1))
    )
    per_message = (
        union_all([expected, actual])
        .groupBy(*position_columns)
        .agg(F.sum(expected_count).alias("due"), F.sum(actual_count).alias("stored"))
    )
    return per_message.groupBy(*schemas.LOG_PARTITION).agg(
        count(expected_count).alias("events_count"),
        count_if(actual_count.isNull()).alias("missing_count"),
        count_if(actual_count != expected_count).alias("miscounted_count"),
        count_if(expected_count.isNull()).alias("unlogged_count"),
        F.min(
            when(zeroifnull(actual_count) != expected_count, col("msg_offset"))
        ).alias("replay_from"),
    )
