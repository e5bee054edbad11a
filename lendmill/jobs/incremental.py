"""Incremental refresh of the reporting marts without rescanning detail rows.

Rounded measures are not additive, so the marts share a separate keyed table of *contributions*: unrounded partial
aggregates per input file and mart group. Contributions are keyed by the full file path and a checksum of the
file's records. Reprocessing a file therefore overwrites its contributions instead of double-counting them,
while different content at the same path counts as a new delivery.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lendmill import schemas, storage
from lendmill.concurrency import map_concurrently
from lendmill.functions.identifiers import CHECKSUM_TYPE, row_checksum
from lendmill.operators import applications, marts
from lendmill.operators.marts import MARTS, Mart
from lendmill.operators.rows import join_null_safe
from lendmill.scratch import materialize
from lendmill.sources import deliveries
from lendmill.sources.keyed_table import KeyedTable

_CONTRIBUTIONS = "contributions"


def initialize_marts(
    history_df: DataFrame, output_path: str, selected_marts: Sequence[Mart] = MARTS
) -> dict[str, DataFrame]:
    """Rebuild ``selected_marts`` under ``output_path`` from the full history, and return them by name."""
    spark = history_df.sparkSession
    null_file_cols = {
        "file_name": lit(None).cast("string"),
        "checksum": lit(None).cast(CHECKSUM_TYPE),
    }
    keys = [
        *null_file_cols,
        "mart",
        *(key for mart in selected_marts for key in mart.keys),
    ]
    contributions = KeyedTable(
        spark, storage.join_path(output_path, _CONTRIBUTIONS), keys
    )
    contributions.replace(
        marts.aggregate_combined_totals(
            applications.clean(history_df), selected_marts
        ).withColumns(null_file_cols)
    )

    def initialize_mart(mart: Mart) -> tuple[str, DataFrame]:
        table = _mart_table(spark, output_path, mart)
        table.replace(
            marts.compute_measures(
                marts.select_mart_totals(contributions.read(), mart), mart
            )
        )
        return mart.name, table.read()

    return dict(map_concurrently(spark, initialize_mart, selected_marts))


def refresh_marts(
    spark: SparkSession, input_path: str, output_path: str
) -> dict[str, DataFrame]:
    """Merge input files into the marts, and return each mart with its recomputed groups flagged as ``refreshed``.

    The files are parsed once for all marts, and only the affected groups are rewritten.
    """
    contributions = KeyedTable(spark, storage.join_path(output_path, _CONTRIBUTIONS))
    storage.require_disjoint_paths(spark, input_path, contributions.path)
    mart_tables = {
        mart: _mart_table(spark, output_path, mart)
        for mart in MARTS
        if set(mart.keys) <= set(contributions.keys)
    }
    # A mart built only from the new files would look complete but omit all historical data.
    if not mart_tables or not all(table.exists() for table in mart_tables.values()):
        raise FileNotFoundError(f"The marts below {output_path} have not been started")

    with deliveries.balance_file_partitions(spark):
        incoming_df = materialize(
            _compute_file_contributions(spark, input_path, list(mart_tables)),
            "delivered",
        )
    contributions.upsert(incoming_df)

    def refresh_mart(mart: Mart) -> tuple[str, DataFrame]:
        table = mart_tables[mart]
        affected_keys_df = marts.select_mart_totals(incoming_df, mart).select(
            *mart.keys, lit(True).alias("refreshed")
        )
        affected_totals_df = join_null_safe(
            marts.select_mart_totals(contributions.read(), mart),
            affected_keys_df,
            mart.keys,
            "left_semi",
        )
        table.upsert(
            marts.compute_measures(
                marts.merge_totals(affected_totals_df, mart.keys), mart
            )
        )
        flagged_df = join_null_safe(
            table.read(), affected_keys_df.distinct(), mart.keys, "left"
        )
        return mart.name, flagged_df.fillna(False, ["refreshed"])

    return dict(map_concurrently(spark, refresh_mart, mart_tables))


def _compute_file_contributions(
    spark: SparkSession, input_path: str, selected_marts: Sequence[Mart]
) -> DataFrame:
    records_df = applications.clean(
        deliveries.read_csv_records(
            spark, input_path, schemas.APPLICATION, full_names=True
        )
    )
    group_checksum = F.sum(row_checksum(schemas.APPLICATION.names)).alias("checksum")
    file_checksum = F.sum("checksum").over(Window.partitionBy("mart", "file_name"))
    return marts.aggregate_combined_totals(
        records_df, selected_marts, ["file_name"], [group_checksum]
    ).withColumn("checksum", file_checksum)


def _mart_table(spark: SparkSession, output_path: str, mart: Mart) -> KeyedTable:
    return KeyedTable(spark, storage.join_path(output_path, mart.name), mart.keys)
