"""Split numbered rows, such as messages or lines, into consecutive slices (batches) of bounded size."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    dense_rank,
    desc,
    lit,
    zeroifnull,
)

from lendmill import storage
from lendmill.scratch import allocate_scratch_paths
from lendmill.sources.datasets import repartition_if_small

_RANGE, _SLICE = "_range", "slice_no"

# Slices consist of whole position ranges, so they may be underfilled by about 1 / _RANGES_PER_SLICE.
_RANGES_PER_SLICE = 16


@dataclass(frozen=True)
class SliceSpec:
    """Specification for splitting rows into ordered slices of at most ``max_rows`` rows.

    Each row has a unique ``position`` within its ``sequence``, and slicing preserves that order. Sequences are
    interleaved by time if they share a ``clock`` column, and concatenated otherwise.
    """

    sequence: tuple[str, ...]
    position: str
    max_rows: int
    clock: str | None = None

    def __post_init__(self) -> None:
        if self.max_rows < 1:
            raise ValueError(f"A batch must take at least one row, not {self.max_rows}")

    def plan(self, df: DataFrame) -> DataFrame:
        """Assign each position range to a slice. Only the per-range aggregates are shuffled and sorted."""
        min_time = F.min(self.clock or lit(0)).alias("time")
        ranges = (
            self._ranged(df)
            .groupBy(*self.sequence, _RANGE)
            .agg(count("*").alias("rows"), min_time)
        )
        # The minimum time over the remaining ranges is monotonic, so a future-dated row cannot delay later rows.
        due_time = F.min("time").over(
            Window.partitionBy(*self.sequence).orderBy(desc(_RANGE))
        )
        preceding_rows = F.sum("rows").over(
            Window.orderBy("due", *self.sequence, _RANGE)
        ) - col("rows")
        slice_bucket = call_function(
            "div", preceding_rows, lit(self.max_rows - self._range_size() + 1)
        )
        slice_no = dense_rank().over(Window.orderBy("filled")) - 1
        bucketed_ranges = ranges.withColumn("due", due_time).withColumn(
            "filled", slice_bucket
        )
        return bucketed_ranges.select(*self.sequence, _RANGE, slice_no.alias(_SLICE))

    def cut(self, df: DataFrame, plan: DataFrame) -> Iterator[DataFrame]:
        """Yield the slices of a materialized ``plan`` in order.

        The rows are written once, partitioned by slice, so reading one slice does not scan the others.
        """
        spark = df.sparkSession
        (scratch_dir,) = allocate_scratch_paths(spark, "slices")
        sliced = self._ranged(df).join(plan, [*self.sequence, _RANGE]).drop(_RANGE)
        sliced.write.partitionBy(_SLICE).parquet(scratch_dir)
        for slice_no in range(count_slices(plan)):
            path = storage.join_path(scratch_dir, f"{_SLICE}={slice_no}")
            partition_exists = storage.exists(spark, path)
            yield (
                repartition_if_small(spark.read.schema(df.schema).parquet(path), path)
                if partition_exists
                else df.limit(0)
            )

    def _range_size(self) -> int:
        return max(1, self.max_rows // _RANGES_PER_SLICE)

    def _ranged(self, df: DataFrame) -> DataFrame:
        position = col(self.position)
        quotient = call_function("div", position, lit(self._range_size()))
        return df.withColumn(
            _RANGE, quotient - (position % self._range_size() < 0).cast("long")
        )


def rows_per_slice(total_rows: int, max_slices: int) -> int:
    """Return a ``max_rows`` value that splits ``total_rows`` into at most ``max_slices`` slices of similar size."""
    return math.ceil(
        total_rows / max_slices * _RANGES_PER_SLICE / (_RANGES_PER_SLICE - 1)
    )


def count_slices(plan: DataFrame) -> int:
    """Return the number of slices in a plan."""
    return plan.agg(zeroifnull(F.max(_SLICE) + 1)).first()[0]
