"""Enforce the data retention policy by purging long-inactive customers from all tables."""

from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, zeroifnull

from lendmill import storage
from lendmill.concurrency import map_concurrently
from lendmill.functions import times
from lendmill.functions.identifiers import client_to_customer_id
from lendmill.operators.rows import union_all
from lendmill.operators.skew import look_up
from lendmill.scratch import materialize
from lendmill.sources import datasets

APPLICATIONS = "applications"
CALLS = "calls"
FLAT_ROWS = "flat_rows"
RECEIPT = "receipt"

_OWNER = "_owner"


class _ActivityColumns(NamedTuple):
    """Column expressions for a table's customer ID and activity timestamp."""

    customer: Column
    active_at: Column


def purge_inactive(
    spark: SparkSession,
    applications_path: str,
    calls_path: str,
    events_path: str,
    cutoff: date,
    output_path: str,
) -> DataFrame:
    """Overwrite the three purged tables and the deletion receipt under ``output_path``, and return the receipt.

    Drops all rows, including undated ones, for customers whose latest valid timestamp across the three tables is
    before ``cutoff`` (UTC). Rows with a null customer ID and customers with no valid timestamp are retained.
    The source tables are not modified, so reruns produce the same receipt. Their owners must expire them
    once readers have switched to the purged tables.
    """
    source_paths = {
        APPLICATIONS: applications_path,
        CALLS: calls_path,
        FLAT_ROWS: events_path,
    }
    for source_path in source_paths.values():
        for name in (*source_paths, RECEIPT):
            storage.require_disjoint_paths(
                spark, source_path, storage.join_path(output_path, name)
            )
    tables = {
        name: datasets.read_dataset(spark, source_path)
        for name, source_path in source_paths.items()
    }
    inactive_df = materialize(
        _summarize_customer_activity(tables).filter(
            col("last_active_at") < times.utc_midnight(cutoff)
        ),
        "inactive",
    )

    def purge_table(name: str) -> tuple[str, DataFrame]:
        with_customer_df = tables[name].withColumn(
            _OWNER, _get_activity_columns()[name].customer
        )
        retained_df = look_up(
            with_customer_df,
            inactive_df.select(col("customer_id").alias(_OWNER)),
            [_OWNER],
            "left_anti",
        )
        return name, datasets.write_parquet(retained_df.drop(_OWNER), output_path, name)

    purged_tables = dict(map_concurrently(spark, purge_table, tables))
    remaining_counts_df = _summarize_customer_activity(purged_tables).select(
        "customer_id", struct(*tables).alias("left")
    )
    deleted_counts = (
        (col(name) - zeroifnull(f"left.{name}")).alias(f"{name}_deleted")
        for name in tables
    )
    receipt_df = inactive_df.join(remaining_counts_df, "customer_id", "left").select(
        "customer_id", "last_active_at", *deleted_counts
    )
    return datasets.write_parquet(receipt_df, output_path, RECEIPT)


def _get_activity_columns() -> dict[str, _ActivityColumns]:
    return {
        APPLICATIONS: _ActivityColumns(
            col("customer_id"), times.parse_plain_time(col("event_time"))
        ),
        CALLS: _ActivityColumns(
            client_to_customer_id(col("client_id")),
            times.parse_plain_time(col("call_time")),
        ),
        FLAT_ROWS: _ActivityColumns(col("customer_id"), col("kafka_timestamp")),
    }


def _summarize_customer_activity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each customer's ``last_active_at`` and row count per table."""
    activity_df = union_all(
        df.select(*_get_activity_columns()[name], lit(name)).toDF(
            "customer_id", "active_at", "table"
        )
        for name, df in tables.items()
    )
    row_counts = (count_if(col("table") == name).alias(name) for name in tables)
    by_customer = activity_df.dropna(subset="customer_id").groupBy("customer_id")
    return by_customer.agg(F.max("active_at").alias("last_active_at"), *row_counts)
