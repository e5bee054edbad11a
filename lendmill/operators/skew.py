"""Data skew handling: hot key detection and salted joins."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    lit,
    map_from_arrays,
    sequence,
    spark_partition_id,
    xxhash64,
)

from lendmill import storage
from lendmill.session import get_shuffle_partitions

# Session config key for the maximum number of a hot key's rows in one window partition.
BLOCK_ROWS_SETTING = "spark.lendmill.blockRows"
_DEFAULT_BLOCK_ROWS = 32_768

_MAX_TRACKED = 1_000_000

# Number of intermediate tasks that merge the scan tasks' sketches before the final merge.
_MERGE_TASKS = 256

# Salts hash to arbitrary tasks, so a hot key gets several salts per task it needs to even out the load.
_SALTS_PER_TASK = 4
_SALT_COLUMN = "_salt"


def get_block_rows(spark: SparkSession) -> int:
    """Return the block size, in rows, used to split hot keys."""
    return int(spark.conf.get(BLOCK_ROWS_SETTING, str(_DEFAULT_BLOCK_ROWS)))


def detect_hot_keys(
    df: DataFrame, keys: Sequence[str], block_rows: int | None = None
) -> Column | None:
    """Return a predicate that matches hot keys, or None if there are none.

    A key is hot if its row count exceeds both ``block_rows`` and half an average shuffle partition, so there are
    at most twice as many hot keys as shuffle partitions. The predicate only affects partitioning, never results,
    so ``df`` may be any DataFrame that is cheap to scan and has a similar key distribution.
    """
    hot_key_hashes = list(_estimate_tasks_per_hot_key(df, keys, block_rows))
    return xxhash64(*keys).isin(hot_key_hashes) if hot_key_hashes else None


def look_up(
    df: DataFrame, lookup_table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a file-backed ``lookup_table`` with one row per key.

    ``how`` may be inner or any left join type. If the table's files fit within the broadcast threshold, Spark is
    left to broadcast it. Otherwise, hot keys are salted and their lookup rows are replicated for each salt.
    """
    task_counts = (
        {} if _fits_broadcast(lookup_table) else _estimate_tasks_per_hot_key(df, keys)
    )
    if not task_counts:
        return df.join(lookup_table, list(keys), how)
    tasks_by_hash = map_from_arrays(
        lit(list(task_counts)), lit(list(task_counts.values()))
    )
    num_salts = coalesce(tasks_by_hash[xxhash64(*keys)] * _SALTS_PER_TASK, lit(1))
    # Salt by partition id: a row hash would not spread exact duplicates, and a random salt could change on retry.
    salted = df.withColumn(_SALT_COLUMN, spark_partition_id() % num_salts)
    typed_lookup = lookup_table.withColumns(
        {key: col(key).cast(df.schema[key].dataType) for key in keys}
    )
    replicated_lookup = typed_lookup.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def estimate_frequent_values(df: DataFrame, column: Column, tracked: int) -> DataFrame:
    """Return the most frequent values of a non-null ``column`` with a count ``estimate`` and the ``total`` row count.

    The estimation error is below ``2.7 * total / tracked``. Any value whose count exceeds twice that is included.
    """
    sketch_size = lit(tracked)
    partial_sketches = (
        df.select(
            column.alias("value"), (spark_partition_id() % _MERGE_TASKS).alias("merger")
        )
        .groupBy("merger")
        .agg(
            call_function("approx_top_k_accumulate", col("value"), sketch_size).alias(
                "summary"
            ),
            count("*").alias("rows"),
        )
    )
    # Group by a constant so that empty input yields no rows; approx_top_k_combine cannot handle empty input.
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("summary"), sketch_size).alias(
            "summary"
        ),
        F.sum("rows").alias("total"),
    )
    top_values = inline(
        call_function("approx_top_k_estimate", col("summary"), sketch_size)
    )
    return merged_sketch.select(top_values.alias("value", "estimate"), "total")


def _estimate_tasks_per_hot_key(
    df: DataFrame, keys: Sequence[str], block_rows: int | None = None
) -> dict[int, int]:
    """Map each hot key's hash to the estimated number of tasks it needs, without shuffling the input rows."""
    spark = df.sparkSession
    max_hot_keys = 2 * get_shuffle_partitions(spark)
    counts = estimate_frequent_values(
        df, xxhash64(*keys), tracked=min(8 * max_hot_keys, _MAX_TRACKED)
    )
    num_tasks = ceil(
        col("estimate")
        / greatest(
            col("total") / max_hot_keys, lit(block_rows or get_block_rows(spark))
        )
    )
    return dict(counts.filter(num_tasks > 1).select("value", num_tasks).collect())


def _fits_broadcast(table: DataFrame) -> bool:
    spark = table.sparkSession
    threshold_bytes = storage.parse_size(
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )
    file_sizes = (
        storage.size_bytes(spark, storage.from_uri(file)) for file in table.inputFiles()
    )
    return all(
        total_bytes <= threshold_bytes
        for total_bytes in accumulate(file_sizes, initial=0)
    )
