"""JDBC source for a keyed table in a relational database. Requires the database's JDBC driver on the classpath."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from os.path import commonprefix

from pyspark.sql import DataFrame, SparkSession

from lendmill.sources.login import Login

# Without a fetch size, many databases return the entire result set at once.
_FETCH_SIZE = 10_000
# Each key range opens a connection, and a database allows far fewer connections than a cluster has cores.
_MAX_RANGES = 64


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC table with a string key, read with one task per key range. Each range is an index scan.

    Spark's built-in JDBC partitioning only supports numeric, date and timestamp columns. ``split_at`` lists split
    points in the database's ascending sort order. If it is omitted, the range between the minimum and maximum key
    is split evenly, which works well for sequential IDs.
    """

    url: str
    name: str
    key: str
    login: Login
    split_at: Sequence[str] = ()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the full table. Each key range is read in a separate transaction."""
        partitioned_table = (
            self if self.split_at else replace(self, split_at=self._find_splits(spark))
        )
        return spark.read.jdbc(
            self.url,
            self.name,
            predicates=partitioned_table.key_ranges(),
            properties=self.properties(),
        )

    def key_ranges(self) -> list[str]:
        """Return one SQL predicate per key range. Every row matches exactly one predicate."""
        if any(lower >= upper for lower, upper in pairwise(self.split_at)):
            raise ValueError(
                f"The values to split at must ascend: {list(self.split_at)}"
            )
        if not self.split_at:
            return ["1 = 1"]
        bounds = ["'" + value.replace("'", "''") + "'" for value in self.split_at]
        inner_predicates = [
            f"{self.key} >= {lower} AND {self.key} < {upper}"
            for lower, upper in pairwise(bounds)
        ]
        return [
            f"{self.key} < {bounds[0]} OR {self.key} IS NULL",
            *inner_predicates,
            f"{self.key} >= {bounds[-1]}",
        ]

    def properties(self) -> dict[str, str]:
        """Return the JDBC connection properties."""
        return {
            "user": self.login.username,
            "password": self.login.password,
            "fetchsize": str(_FETCH_SIZE),
        }

    def _find_splits(self, spark: SparkSession) -> list[str]:
        bounds_query = f"(SELECT MIN({self.key}) AS least_key, MAX({self.key}) AS greatest_key FROM {self.name}) key_span"
        min_key, max_key = spark.read.jdbc(
            self.url, bounds_query, properties=self.properties()
        ).first()
        num_ranges = min(spark.sparkContext.defaultParallelism, _MAX_RANGES)
        return (
            []
            if min_key is None
            else compute_split_points(min_key, max_key, num_ranges)
        )


def compute_split_points(min_key: str, max_key: str, ranges: int) -> list[str]:
    """Return evenly spaced split points between two keys, based on the digits after their common prefix."""
    prefix = commonprefix([min_key, max_key])
    bound_digits = [
        re.match("[0-9]*", key.removeprefix(prefix))[0] for key in (min_key, max_key)
    ]
    # Pad on the right, because digit strings sort lexicographically, like the digits after a decimal point.
    width = max(map(len, bound_digits)) + len(str(ranges))
    low = int(bound_digits[0].ljust(width, "0"))
    high = int(bound_digits[1].ljust(width, "9"))
    return sorted(
        {
            f"{prefix}{low + (high - low) * i // ranges:0{width}}"
            for i in range(1, ranges)
        }
    )
