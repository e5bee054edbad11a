"""Intermediate results in the cluster's shared checkpoint folder, where they outlive any executor.

Each scratch folder has a fresh random name. It is removed when the application exits or, if it was
made inside ``short_lived``, when that block ends.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Concatenate
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lendmill import storage
from lendmill.session import get_shared_folder, with_defaults

_SHORT_LIVED_FOLDERS: ContextVar[list[str] | None] = ContextVar(
    "short_lived_folders", default=None
)

# Without this, shuffle files stay on the executors' disks until a garbage collection happens to free them.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Make a new, empty folder on shared storage."""
    made = _SHORT_LIVED_FOLDERS.get()
    if made is None:
        return create_long_lived_folder(spark, label)
    path = _create_folder(spark, label)
    made.append(path)
    return path


def create_long_lived_folder(spark: SparkSession, label: str) -> str:
    """Make a scratch folder that outlives any ``short_lived`` block, for files that executors may fetch at any time."""
    path = _create_folder(spark, label)
    system, location = storage.get_file_system(spark, path)
    system.deleteOnExit(location)
    return path


def allocate_scratch_paths(spark: SparkSession, *names: str) -> list[str]:
    """Paths with the given names, not yet created, in one new scratch folder."""
    folder = create_scratch_folder(spark, names[-1])
    return [storage.join_path(folder, name) for name in names]


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute rows once, store them and read them back.

    This cuts the lineage and tells the planner their true size: a join broadcasts them only if they
    are below the broadcast threshold, and otherwise shuffles them, with hot keys split adaptively.
    """
    spark = rows.sparkSession
    path = storage.join_path(create_scratch_folder(spark, label), "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Remove the scratch folders made inside the block when it ends, as after each batch of a stream."""
    made: list[str] = []
    token = _SHORT_LIVED_FOLDERS.set(made)
    try:
        yield
    finally:
        _SHORT_LIVED_FOLDERS.reset(token)
        for path in made:
            system, location = storage.get_file_system(spark, path)
            system.delete(location, True)


def settled[**Options](
    steps: Callable[Concatenate[DataFrame, Options], DataFrame],
) -> Callable[Concatenate[DataFrame, Options], DataFrame]:
    """Make a transformation of many steps run at once, store its result and free the disk that its steps took."""

    @wraps(steps)
    def run(
        rows: DataFrame, *args: Options.args, **kwargs: Options.kwargs
    ) -> DataFrame:
        spark = rows.sparkSession
        path = storage.join_path(
            create_scratch_folder(spark, steps.__name__.strip("_")), "rows"
        )
        with short_lived(spark), with_defaults(spark, _SHUFFLE_CLEANUP_CONF):
            result = steps(rows, *args, **kwargs)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return run


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Keep rows on the executors for the block. What a lost executor held is computed again."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _create_folder(spark: SparkSession, label: str) -> str:
    path = storage.join_path(
        get_shared_folder(spark), f"lendmill-{label}-{uuid4().hex}"
    )
    system, location = storage.get_file_system(spark, path)
    system.mkdirs(location)
    return path
