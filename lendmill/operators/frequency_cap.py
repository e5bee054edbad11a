"""Frequency capping: find the calls that a limit of one call per client per 24 hours would have blocked.

Whether a call is allowed depends on the last *allowed* call, so each client's timeline must be scanned
sequentially. The scan runs over bitmaps rather than individual calls: one 64-bit word per client and
64-second bucket, with a bit set for each second in which a call starts. This bounds the data per client
to 1,350 words a day, regardless of call volume. The result is then joined back to the calls in parallel.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_size,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    instr,
    lit,
    nullif,
    pmod,
    reverse,
    sort_array,
    struct,
    try_element_at,
    unix_seconds,
    when,
)

from lendmill.functions import times
from lendmill.operators.campaigns import with_valid_call_time
from lendmill.operators.rows import with_column_evaluated_once, prepend_key_hash
from lendmill.operators.skew import look_up
from lendmill.scratch import materialize

# Seconds covered by one bitmap word: one per bit of a long.
_WORD_SEC = 64


def apply_cap(calls: DataFrame, cooldown_sec: int = times.DAY) -> DataFrame:
    """Flag whether each call is ``allowed``; if not, ``blocked_by`` is the id of the call that blocked it.

    Calls are ordered by time, then id. A blocked call does not reset the cooldown.
    """
    if cooldown_sec < _WORD_SEC:
        raise ValueError(
            f"The wait must be at least {_WORD_SEC} seconds, not {cooldown_sec}"
        )
    second = col("second")
    valid_calls = with_valid_call_time(calls.filter(col("client_id").isNotNull()))
    valid_calls = valid_calls.select(
        "call_id", "client_id", "called_at", unix_seconds("called_at").alias("second")
    )
    allowed_seconds = materialize(
        _find_allowed_seconds(valid_calls, cooldown_sec), "allowed"
    )
    allowed_calls = (
        look_up(valid_calls, allowed_seconds, ["client_id", "second"], "left_semi")
        .groupBy("second", "client_id")
        .agg(F.min("call_id").alias("call_id"))
    )

    # Each cooldown-length period has at most one allowed call, whose cooldown may extend into the next period.
    period = floor(second / cooldown_sec)
    cooldowns = (
        allowed_calls.withColumn("period", explode(array(period, period + 1)))
        .groupBy("period", "client_id")
        .agg(
            F.min(struct("second", "call_id")).alias("earlier"),
            F.max(struct("second", "call_id")).alias("later"),
        )
    )
    joined = look_up(
        valid_calls.withColumn("period", period),
        materialize(cooldowns, "waits"),
        ["client_id", "period"],
        "left",
    )

    def get_blocking_call_id(column: str) -> Column:
        return when(
            (second - col(f"{column}.second")).between(0, cooldown_sec - 1),
            col(f"{column}.call_id"),
        )

    blocked_by = nullif(
        coalesce(get_blocking_call_id("earlier"), get_blocking_call_id("later")),
        col("call_id"),
    )
    return joined.select(
        "call_id",
        "client_id",
        "called_at",
        blocked_by.isNull().alias("allowed"),
        blocked_by.alias("blocked_by"),
    )


def _find_allowed_seconds(calls: DataFrame, cooldown_sec: int) -> DataFrame:
    """Return the epoch seconds of allowed calls, only for the few clients that also have a blocked call."""

    def append_next_allowed(acc: Column, word: Column) -> Column:
        # The lowest set bit after the current cooldown is the next allowed second. Each word has at most one.
        cooldown_end = try_element_at(acc, lit(-1)) + cooldown_sec
        bit_offset = greatest(cooldown_end - word["start"], lit(0))
        shifted = call_function(
            "shiftrightunsigned", word["bits"], bit_offset.cast("int")
        )
        eligible_bits = when(bit_offset < _WORD_SEC, shifted)
        next_allowed = (
            word["start"] + bit_offset + instr(reverse(F.bin(eligible_bits)), "1") - 1
        )
        return when(eligible_bits != 0, array_append(acc, next_allowed)).otherwise(acc)

    bit_index = pmod("second", lit(_WORD_SEC))
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index.cast("int"))
    words = calls.groupBy("client_id", (col("second") - bit_index).alias("start")).agg(
        bit_or(bit_mask).alias("bits"), count("*").alias("calls")
    )
    client_bitmaps = words.groupBy(*prepend_key_hash("client_id")).agg(
        F.sum("calls").alias("calls"),
        sort_array(collect_list(struct("start", "bits"))).alias("words"),
    )
    allowed_seconds = aggregate(
        "words", array().cast("array<long>"), append_next_allowed
    )
    scanned = with_column_evaluated_once(
        client_bitmaps.filter(col("calls") > 1), "allowed", allowed_seconds
    )
    capped_clients = scanned.filter(array_size("allowed") < col("calls"))
    return capped_clients.select("client_id", explode("allowed").alias("second"))
