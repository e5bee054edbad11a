"""Jobs for the keyed table of marketing calls, located by directory path or by ``table:NAME`` in the catalog."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from lendmill import schemas, storage
from lendmill.concurrency import run_concurrently
from lendmill.operators import calls
from lendmill.operators.audits import diff_by_key
from lendmill.operators.records import parse_typed_records
from lendmill.operators.skew import look_up
from lendmill.scratch import materialize
from lendmill.sources import datasets, deliveries
from lendmill.sources.database import DatabaseTable
from lendmill.sources.keyed_table import open_table

SNAPSHOT = "calls_snapshot"


class LoadResult(NamedTuple):
    """The loaded table with its persisted rejected-files report and data profile."""

    table: DataFrame
    refused_files: DataFrame
    profile: DataFrame


class UpsertResult(NamedTuple):
    """The upserted table with a ``change_type`` per row, and the lines quarantined for null keys."""

    table: DataFrame
    quarantine: DataFrame


def check_input_keys(spark: SparkSession, input_path: str, table: str) -> DataFrame:
    """Report primary key violations for each input file without modifying any data."""
    lines_df = deliveries.read_lines(spark, input_path)
    return calls.find_key_violations(
        lines_df,
        parse_typed_records(lines_df, schemas.CALL),
        datasets.read_dataset(spark, table),
    )


def overwrite_table(df: DataFrame, location: str) -> DataFrame:
    """Overwrite the table with ``df`` and return it. Null or duplicate keys raise before anything is written."""
    if violation := calls.find_invalid_keys(df).first():
        raise ValueError(
            f"{calls.PRIMARY_KEY} must be filled and unique, but {violation['count']} rows have {violation[calls.PRIMARY_KEY]!r}"
        )
    table = open_table(df.sparkSession, location, [calls.PRIMARY_KEY])
    table.replace(_conform_to_schema(df))
    return table.read()


def load(spark: SparkSession, input_path: str, location: str) -> LoadResult:
    """Load the files whose keys are filled and unique into the table, creating it if it is absent.

    Any other file is refused whole. Where loaded files share a key, the greatest file name wins.
    """
    storage.require_disjoint_paths(spark, input_path, location)
    with deliveries.balance_file_partitions(spark):
        records_df = materialize(
            deliveries.read_csv_records(spark, input_path, schemas.CALL), "records"
        )
    table = open_table(spark, location, [calls.PRIMARY_KEY])
    report_path = table.report_folder()
    rejected_files_df = datasets.write_parquet(
        calls.refused_files(records_df), report_path, "refused_files"
    )
    table.upsert(
        calls.get_latest_records(
            look_up(records_df, rejected_files_df, ["file_name"], "left_anti"),
            "file_name",
        )
    )
    loaded_df = table.read()
    return LoadResult(
        loaded_df,
        rejected_files_df,
        datasets.write_parquet(
            calls.build_load_profile(loaded_df), report_path, "profile"
        ),
    )


def upsert(spark: SparkSession, input_path: str, location: str) -> UpsertResult:
    """Upsert new and corrected calls; the last input record for each key replaces the entire row."""
    storage.require_disjoint_paths(spark, input_path, location)
    table = open_table(spark, location, [calls.PRIMARY_KEY])
    existing_df = table.read()
    has_null_key = col(calls.PRIMARY_KEY).isNull()
    records_df = parse_typed_records(
        deliveries.read_lines(spark, input_path), schemas.CALL
    )
    records_df = materialize(
        records_df.withColumn("line_text", when(has_null_key, col("line_text"))),
        "records",
    )
    null_key_df = records_df.filter(has_null_key).select(*schemas.LINE.names)
    quarantine_df, incoming_df = run_concurrently(
        spark,
        lambda: datasets.write_parquet(
            null_key_df, table.report_folder(), "quarantine"
        ),
        lambda: materialize(
            calls.get_latest_records(records_df, "file_name", "line_no"), "delivered"
        ),
    )
    changes_df = materialize(calls.detect_changes(incoming_df, existing_df), "changes")
    table.upsert(changes_df.drop("change_type"))
    merged_df = table.read().join(
        changes_df.select(calls.PRIMARY_KEY, "change_type"), calls.PRIMARY_KEY, "left"
    )
    return UpsertResult(merged_df.fillna("unchanged", ["change_type"]), quarantine_df)


def snapshot(
    spark: SparkSession, table: str | DatabaseTable, output_path: str
) -> DataFrame:
    """Overwrite the table's CSV snapshot under ``output_path``, and return the rows read back from it."""
    if isinstance(table, str):
        storage.require_disjoint_paths(
            spark, table, storage.join_path(output_path, SNAPSHOT)
        )
    return datasets.write_csv(_read_calls(spark, table), output_path, SNAPSHOT)


def verify_snapshot(
    spark: SparkSession, table: str | DatabaseTable, output_path: str
) -> DataFrame:
    """Return the calls inserted, deleted or updated since the snapshot under ``output_path``."""
    snapshot_path = storage.join_path(output_path, SNAPSHOT)
    if not storage.exists(spark, snapshot_path):
        raise FileNotFoundError(f"There is no snapshot below {output_path}")
    return diff_by_key(
        datasets.read_csv(spark, snapshot_path, schemas.CALL),
        _read_calls(spark, table),
        [calls.PRIMARY_KEY],
    )


def _read_calls(spark: SparkSession, table: str | DatabaseTable) -> DataFrame:
    return _conform_to_schema(
        table.read(spark)
        if isinstance(table, DatabaseTable)
        else datasets.read_dataset(spark, table)
    )


def _conform_to_schema(df: DataFrame) -> DataFrame:
    return df.select(*schemas.CALL.names).to(schemas.CALL)
