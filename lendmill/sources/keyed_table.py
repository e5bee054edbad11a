"""Keyed tables (one row per key) with atomic writes: readers see either the old or the new version.

Both table types are plain Parquet. Each write goes to a new directory and is committed by pointing the table at it.
They support a single writer and any number of readers. Unreferenced directories are left for retention cleanup.
"""

import json
import math
from collections.abc import Callable, Iterable, Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    left,
    length,
    lit,
    pmod,
    zeroifnull,
)
from pyspark.sql.types import StructType

from lendmill import storage
from lendmill.functions import times
from lendmill.operators.rows import join_null_safe, union_all
from lendmill.operators.skew import detect_hot_keys
from lendmill.scratch import cached
from lendmill.session import get_shuffle_partitions

# Spark config keys that control the partition granularity of a new table, and their defaults.
BUCKETS_SETTING = "spark.lendmill.tableBuckets"
PART_HOURS_SETTING = "spark.lendmill.partHours"
_DEFAULT_BUCKETS = "256"
_DEFAULT_PART_HOURS = "168"

# Trailing key characters ignored when bucketing. IDs are sequential, so a batch touches only a few buckets.
_KEY_SUFFIX_LENGTH = 4

# Compact a partition after this many appends to limit its file count.
_MAX_APPENDS = 16

_PART = "part_no"
_LANE = "_lane"
_ARRIVES = "_arrives"
_STAYS = "_stays"

# Reduces to one row per key and must accept its own output. It also groups by the given columns and preserves them.
Reduction = Callable[[DataFrame, Sequence[str]], DataFrame]


@dataclass(frozen=True)
class _Version:
    """Metadata for one table version.

    ``grain`` is the partition interval in seconds, or the bucket count if there is no time column. ``folders`` maps
    each partition to its latest data directory. After appends, ``earlier`` lists the partition's older directories.
    """

    keys: list[str]
    time_column: str | None
    grain: int
    schema: dict | None = None
    folders: dict[str, str] = field(default_factory=dict)
    batch_no: int = -1
    earlier: dict[str, list[str]] = field(default_factory=dict)

    def without(self, partition_ids: set[int], batch_no: int) -> "_Version":
        """Return a copy of this version without the partitions that a batch rewrites."""
        folders = {
            part_id: folder
            for part_id, folder in self.folders.items()
            if int(part_id) not in partition_ids
        }
        earlier = {
            part_id: older_folders
            for part_id, older_folders in self.earlier.items()
            if part_id in folders
        }
        return replace(
            self,
            folders=folders,
            earlier=earlier,
            batch_no=max(batch_no, self.batch_no),
        )


class KeyedTable:
    """A path-based, partitioned table in which a write replaces only the affected partitions.

    Rows are partitioned by intervals of ``time_column`` if set, otherwise by hash buckets of the first key. An
    existing table loads its keys and partitioning from its metadata.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        time_column: str | None = None,
    ):
        self.spark, self.path = spark, path
        self._versions = storage.Journal(spark, storage.join_path(path, "versions"))
        num_buckets = int(spark.conf.get(BUCKETS_SETTING, _DEFAULT_BUCKETS))
        interval_seconds = (
            int(spark.conf.get(PART_HOURS_SETTING, _DEFAULT_PART_HOURS)) * times.HOUR
        )
        self._unwritten = _Version(
            list(keys), time_column, interval_seconds if time_column else num_buckets
        )
        self.keys = self._latest()[1].keys
        if keys and self.keys != list(keys):
            raise ValueError(
                f"The table {path} is keyed by {self.keys}, not by {list(keys)}"
            )

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._latest()[0] > 0

    def holds_batch(self, batch_no: int) -> bool:
        """Return whether this micro-batch has already been committed."""
        return batch_no <= self._latest()[1].batch_no

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._scan(self._latest()[1], lambda _: True)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows of ``df`` map to."""
        version = self._latest()[1]
        partition_ids = _collect_partition_ids(version, [df])
        return self._scan(version, lambda part_id: part_id in partition_ids)

    def read_during(
        self, df: DataFrame, start: Column, end: Column | None = None
    ) -> DataFrame:
        """Read only the time partitions that overlap ``start`` to ``end`` (unbounded if None) for any row of ``df``."""
        version = self._latest()[1]
        end_bucket = (
            lit(math.inf) if end is None else times.time_bucket(end, version.grain)
        )
        bucket_ranges = (
            df.select(times.time_bucket(start, version.grain), end_bucket)
            .distinct()
            .collect()
        )
        return self._scan(
            version,
            lambda part_id: any(low <= part_id <= high for low, high in bucket_ranges),
        )

    def replace(self, df: DataFrame, batch_no: int = -1) -> None:
        """Create or overwrite the table with ``df``, which must have one row per key."""
        self._replace(lambda version: _rebalance_by_partition(df, version), batch_no)

    def replace_reduced(self, df: DataFrame, reduce: Reduction) -> None:
        """Reduce ``df`` to one row per key and overwrite the table, sharing one shuffle between both steps."""

        def partition_and_reduce(version: _Version) -> DataFrame:
            is_hot = detect_hot_keys(df, self.keys)
            pre_reduced_df = (
                df
                if is_hot is None
                else union_all([df.filter(~is_hot), reduce(df.filter(is_hot), ())])
            )
            partitioned_df = reduce(
                _repartition_by_key(pre_reduced_df, version, version.grain),
                (_PART, _LANE),
            )
            return partitioned_df.drop(_LANE).sortWithinPartitions(_PART, *self.keys)

        if self._latest()[1].time_column:
            # Reduce first, because the rows of a key may span several time partitions.
            self.replace(reduce(df, ()))
        else:
            self._replace(partition_and_reduce)

    def append(self, df: DataFrame, batch_no: int = -1) -> None:
        """Append ``df`` without checking for duplicate keys, creating the table if it does not exist."""
        version_no, version = self._latest()
        if not version_no:
            self.replace(df, batch_no)
            return
        _require_columns(self.path, StructType.fromJson(version.schema), df)
        if to_compact := {
            int(part_id)
            for part_id, folders in version.earlier.items()
            if len(folders) >= _MAX_APPENDS
        }:
            df = self._scan(version, lambda part_id: part_id in to_compact).unionByName(
                df
            )
        self._switch(
            version_no + 1,
            version.without(to_compact, batch_no),
            _rebalance_by_partition(df, version),
        )

    def upsert(
        self, df: DataFrame, batch_no: int = -1, replacing: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, which must have one row per key, creating the table if it does not exist.

        Existing rows in ``replacing`` are deleted in the same commit. It must include any row whose timestamp changes.
        """
        version_no, version = self._latest()
        if not version_no:
            self.replace(df, batch_no)
            return
        _require_columns(self.path, StructType.fromJson(version.schema), df)
        with cached(df), nullcontext() if replacing is None else cached(replacing):
            change_dfs = [df.withColumn(_ARRIVES, lit(True))]
            if replacing is not None:
                match_columns = [
                    name
                    for name in df.columns
                    if name in (*self.keys, version.time_column)
                ]
                change_dfs.append(
                    replacing.select(*match_columns, lit(False).alias(_ARRIVES))
                )
            affected_partitions = _collect_partition_ids(version, change_dfs)
            existing_df = self._scan(
                version, lambda part_id: part_id in affected_partitions
            )
            # A join would either broadcast the changed keys via the driver or shuffle the existing rows a second time.
            combined_df = _repartition_by_key(
                union_all([existing_df, *change_dfs]), version, len(affected_partitions)
            )
            key_window = Window.partitionBy(_PART, _LANE, *self.keys)
            should_keep = coalesce(_ARRIVES, count(_ARRIVES).over(key_window) == 0)
            merged_df = (
                combined_df.withColumn(_STAYS, should_keep)
                .filter(_STAYS)
                .drop(_ARRIVES, _STAYS, _LANE)
            )
            self._switch(
                version_no + 1,
                version.without(affected_partitions, batch_no),
                merged_df,
            )

    def report_folder(self) -> str:
        """Return the directory for the reports and quarantined rows of the table's next version."""
        return storage.join_path(self.path, "reports", f"{self._latest()[0] + 1:010d}")

    def _latest(self) -> tuple[int, _Version]:
        version_no, metadata_json = self._versions.latest()
        return version_no, (
            _Version(**json.loads(metadata_json)) if version_no else self._unwritten
        )

    def _scan(
        self, version: _Version, partition_filter: Callable[[int], bool]
    ) -> DataFrame:
        if version.schema is None:
            raise FileNotFoundError(f"There is no table at {self.path}")
        paths = (
            storage.join_path(self.path, "data", folder, f"{_PART}={part_id}")
            for part_id, latest_folder in version.folders.items()
            if partition_filter(int(part_id))
            for folder in (*version.earlier.get(part_id, ()), latest_folder)
        )
        return self.spark.read.schema(StructType.fromJson(version.schema)).parquet(
            *paths
        )

    def _replace(
        self, build_partitioned_df: Callable[[_Version], DataFrame], batch_no: int = -1
    ) -> None:
        if not self.keys:
            raise ValueError(f"A new table needs keys: {self.path}")
        version_no, version = self._latest()
        df = build_partitioned_df(version)
        schema = df.drop(_PART).schema.jsonValue()
        self._switch(
            version_no + 1,
            replace(version, schema=schema, folders={}, earlier={}, batch_no=batch_no),
            df,
        )

    def _switch(
        self, version_no: int, base: _Version, partitioned_df: DataFrame
    ) -> None:
        folder = f"{version_no:010d}-{uuid4().hex}"
        path = storage.join_path(self.path, "data", folder)
        partitioned_df.write.partitionBy(_PART).parquet(path)
        new_folders = {
            name.partition("=")[2]: folder
            for name in storage.list_names(self.spark, path)
            if "=" in name
        }
        appended_ids = new_folders.keys() & base.folders.keys()
        earlier = {
            part_id: [*base.earlier.get(part_id, ()), base.folders[part_id]]
            for part_id in appended_ids
        }
        version = replace(
            base, folders=base.folders | new_folders, earlier=base.earlier | earlier
        )
        self._versions.add(version_no, json.dumps(asdict(version)))


class CatalogTable:
    """A Parquet table in the session catalog, queryable by name in SQL. Every write rewrites the whole table."""

    def __init__(self, spark: SparkSession, name: str, keys: Sequence[str]):
        self.spark = spark
        self.name = name
        self.keys = list(keys)
        database, _, table = name.replace("`", "").rpartition(".")
        database_uri = spark.catalog.getDatabase(
            database or spark.catalog.currentDatabase()
        ).locationUri
        self._home = storage.join_path(
            storage.from_uri(database_uri), f"{table.lower()}.versions"
        )

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        if not self.exists():
            raise FileNotFoundError(f"There is no table {self.name} in the catalog")
        return self.spark.table(self.name)

    def replace(self, df: DataFrame) -> None:
        """Create or overwrite the table with ``df``, which must have one row per key."""
        path = storage.join_path(self._home, "data", uuid4().hex)
        if not self.exists():
            df.write.saveAsTable(self.name, format="parquet", path=path)
            return
        _require_columns(self.name, self.read().schema, df)
        metadata_json = self.spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(?) AS JSON", [self.name]
        ).first()[0]
        metadata = json.loads(metadata_json)
        if metadata.get("provider", "").lower() != "parquet" or {
            "partition_columns",
            "num_buckets",
        } & set(metadata):
            raise ValueError(f"{self.name} is not a plain, unpartitioned Parquet table")
        # INSERT OVERWRITE would delete the old rows before the new ones are fully written.
        df.write.parquet(path)
        self.spark.sql("ALTER TABLE IDENTIFIER(?) SET LOCATION ?", [self.name, path])

    def replace_reduced(self, df: DataFrame, reduce: Reduction) -> None:
        """Reduce ``df`` to one row per key and overwrite the table."""
        self.replace(reduce(df, ()))

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``, which must have one row per key, creating the table if it does not exist."""
        if self.exists():
            df = join_null_safe(
                self.read(), df.select(*self.keys), self.keys, "left_anti"
            ).unionByName(df)
        self.replace(df)

    def report_folder(self) -> str:
        """Return a unique directory next to the table's data for a job's reports and quarantined rows."""
        return storage.join_path(self._home, "reports", uuid4().hex)


def open_table(
    spark: SparkSession, location: str, keys: Sequence[str]
) -> KeyedTable | CatalogTable:
    """Open a keyed table by path, or from the catalog if ``location`` is ``table:NAME``."""
    if location.startswith(storage.CATALOG_PREFIX):
        return CatalogTable(spark, location.removeprefix(storage.CATALOG_PREFIX), keys)
    return KeyedTable(spark, location, keys)


def _partition_expr(version: _Version) -> Column:
    if version.time_column:
        return zeroifnull(times.time_bucket(col(version.time_column), version.grain))
    key = col(version.keys[0]).cast("string")
    return pmod(F.hash(left(key, length(key) - _KEY_SUFFIX_LENGTH)), version.grain)


def _rebalance_by_partition(df: DataFrame, version: _Version) -> DataFrame:
    return df.withColumn(_PART, _partition_expr(version)).hint("rebalance", _PART)


def _repartition_by_key(
    df: DataFrame, version: _Version, num_partitions: int
) -> DataFrame:
    """Repartition by table partition, salting by key hash to maintain parallelism when there are few partitions."""
    num_salts = math.ceil(
        get_shuffle_partitions(df.sparkSession) / max(num_partitions, 1)
    )
    salted_df = df.withColumns(
        {_PART: _partition_expr(version), _LANE: pmod(F.hash(*version.keys), num_salts)}
    )
    return salted_df.repartition(_PART, _LANE)


def _collect_partition_ids(version: _Version, dfs: Iterable[DataFrame]) -> set[int]:
    return {
        part_id
        for df in dfs
        for (part_id,) in df.select(_partition_expr(version)).distinct().collect()
    }


def _require_columns(table: str, schema: StructType, df: DataFrame) -> None:
    expected_dtypes = {column.name: column.dataType.simpleString() for column in schema}
    if dict(df.dtypes) != expected_dtypes:
        raise ValueError(
            f"The table {table} has the columns {expected_dtypes}, not {dict(df.dtypes)}"
        )
