"""Readers for the six input tables used by the named queries.

``data_dir`` is either a directory containing each table as ``<table>.parquet``, or a ``.json`` file that maps table
names to locations. Locations in the JSON file may also be keyed tables or ``table:NAME`` catalog references.

``spread`` repartitions a small table across all cores first, for queries with expensive per-row processing.
"""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from lendmill import schemas, storage
from lendmill.operators import events
from lendmill.operators.applications import clean
from lendmill.scratch import create_scratch_folder, allocate_scratch_paths
from lendmill.sources import datasets, deliveries
from lendmill.sources.message_log import DEFAULT_BATCH_MESSAGES, StoredLog


def get_table_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Resolve a table name to its location."""
    if not data_dir.endswith(".json"):
        return storage.join_path(data_dir, f"{table}.parquet")
    if not storage.exists(spark, data_dir):
        raise FileNotFoundError(f"The list of tables {data_dir} does not exist")
    locations = json.loads(storage.read_text(spark, data_dir))
    if table not in locations:
        raise ValueError(f"{data_dir} does not say where the table {table} lies")
    return locations[table]


def applications(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    """Read the application history, typed but not cleaned."""
    return _read(spark, data_dir, "applications", schemas.APPLICATION, spread)


def read_cleaned_applications(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Read and clean the application history."""
    return clean(applications(spark, data_dir, spread))


def calls(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    """Read the marketing calls, one row per ``call_id``."""
    return _read(spark, data_dir, "calls", schemas.CALL, spread)


def open_message_log(spark: SparkSession, data_dir: str) -> StoredLog:
    """Open the stored message log of loan events."""
    return StoredLog(spark, get_table_path(spark, data_dir, "loan_messages"))


def messages(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    """Read the raw messages from the message log."""
    return _read(spark, data_dir, "loan_messages", schemas.MESSAGE, spread)


def read_loan_events(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Parse loan events from the message log, extracting ``application_id`` and the given fields."""
    return events.parse(
        messages(spark, data_dir, spread=True), ("application_id", *fields)
    )


def read_flat_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read loan events from the message log, flattened to one row per document."""
    return events.flatten_messages(messages(spark, data_dir, spread=True))


def read_archive_lines(
    spark: SparkSession, data_dir: str, archive: str, spread: bool = False
) -> DataFrame:
    """Read a line archive: ``application_lines``, ``call_lines`` or ``loan_event_lines``."""
    return _read(spark, data_dir, archive, schemas.LINE, spread)


def unpack_archive(
    spark: SparkSession, data_dir: str, archive: str, headed: bool = True
) -> str:
    """Extract a line archive to text files in a scratch directory and return its path."""
    output_dir = create_scratch_folder(spark, archive)
    deliveries.unpack(read_archive_lines(spark, data_dir, archive), output_dir, headed)
    return output_dir


def drain_stream(
    spark: SparkSession,
    data_dir: str,
    run_stream: Callable[[DataFrame, str, str], None],
    fetch_messages: int | None = DEFAULT_BATCH_MESSAGES,
) -> str:
    """Run a streaming job directly on the message log and return its output directory.

    ``fetch_messages`` defaults to the log's standard batch size. Pass ``None`` for a job that sizes its batches
    from the backlog, since it needs to see the entire backlog.
    """
    checkpoint_dir, output_dir = allocate_scratch_paths(spark, "checkpoint", "output")
    run_stream(
        open_message_log(spark, data_dir).stream(
            checkpoint_dir, max_messages=fetch_messages
        ),
        checkpoint_dir,
        output_dir,
    )
    return output_dir


@contextmanager
def scratch_table(spark: SparkSession, name: str) -> Iterator[str]:
    """Yield a ``table:...`` location in a temporary database that is dropped on exit. The table is not created."""
    database = f"lendmill_{uuid4().hex}"
    database_dir = storage.qualify_path(spark, create_scratch_folder(spark, name))
    spark.sql("CREATE DATABASE IDENTIFIER(?) LOCATION ?", [database, database_dir])
    try:
        yield f"{storage.CATALOG_PREFIX}{database}.{name}"
    finally:
        spark.sql("DROP DATABASE IDENTIFIER(?) CASCADE", [database])


def stage_flat_rows(spark: SparkSession, data_dir: str) -> str:
    """Write the flattened events to a scratch directory and return its path.

    The rows are written in three appends to simulate consumers of different Kafka partitions.
    """
    (staging_dir,) = allocate_scratch_paths(spark, "flat")
    flat_df = read_flat_rows(spark, data_dir)
    partition = col("kafka_partition")
    for partition_filter in (partition < 1, partition.between(1, 3), partition > 3):
        flat_df.filter(partition_filter).write.mode("append").parquet(staging_dir)
    return staging_dir


def _read(
    spark: SparkSession, data_dir: str, table: str, schema: StructType, spread: bool
) -> DataFrame:
    location = get_table_path(spark, data_dir, table)
    df = datasets.read_dataset(spark, location, schema)
    return datasets.repartition_if_small(df, location) if spread else df
