"""Jobs that process incoming application files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from lendmill import schemas, storage
from lendmill.concurrency import map_concurrently, run_concurrently
from lendmill.operators import applications, marts, quality, repairs
from lendmill.scratch import cached, materialize
from lendmill.sources import datasets, deliveries
from lendmill.sources.keyed_table import CatalogTable, KeyedTable, open_table

CLEANED = "applications_cleaned"
REPAIRED = "applications_repaired"
ACCEPTED, QUARANTINE = "accepted", "quarantine"


def build_marts(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    by_month: bool = False,
    csv_options: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Overwrite the cleaned table and the three marts under ``output_path``, and return them by name.

    The CSV files are parsed once, and all marts are built from a single scan of the cleaned table.
    ``by_month`` partitions that table by ``event_month``. ``csv_options`` are passed to the CSV reader.
    """
    storage.require_disjoint_paths(
        spark, input_path, storage.join_path(output_path, CLEANED)
    )
    records_df = deliveries.read_csv_records(
        spark, input_path, schemas.APPLICATION, csv_options
    ).drop("file_name")
    partition_cols = ["event_month"] if by_month else []
    with deliveries.balance_file_partitions(spark):
        cleaned_df = datasets.write_parquet(
            applications.clean(records_df), output_path, CLEANED, partition_cols
        )
    totals_df = materialize(
        marts.aggregate_combined_totals(cleaned_df, marts.MARTS), "totals"
    )

    def write_mart(mart: marts.Mart) -> tuple[str, DataFrame]:
        mart_df = marts.build_from_totals(
            marts.select_mart_totals(totals_df, mart), mart
        )
        return mart.name, datasets.write_parquet(mart_df, output_path, mart.name)

    return {
        CLEANED: cleaned_df,
        **dict(map_concurrently(spark, write_mart, marts.MARTS)),
    }


def validate_applications(
    spark: SparkSession, input_path: str, output_path: str
) -> dict[str, DataFrame]:
    """Write valid, typed records to ``accepted`` and invalid lines to ``quarantine`` with a rejection reason."""
    storage.require_disjoint_paths(
        spark, input_path, storage.join_path(output_path, ACCEPTED)
    )
    is_invalid = col("reason").isNotNull()
    validated_df = quality.screen_applications(deliveries.read_lines(spark, input_path))
    with cached(
        validated_df.withColumn("line_text", when(is_invalid, col("line_text")))
    ) as records_df:
        outputs = {
            ACCEPTED: records_df.filter(~is_invalid).select(
                "file_name", "line_no", *schemas.APPLICATION.names
            ),
            QUARANTINE: records_df.filter(is_invalid).select(
                *schemas.LINE.names, "reason", "column_name"
            ),
        }
        return {
            name: datasets.write_parquet(df, output_path, name)
            for name, df in outputs.items()
        }


def repair(spark: SparkSession, source_path: str, output_path: str) -> DataFrame:
    """Overwrite and return the repaired application history under ``output_path``. The source is not modified."""
    storage.require_disjoint_paths(
        spark, source_path, storage.join_path(output_path, REPAIRED)
    )
    history_df = datasets.read_dataset(spark, source_path, schemas.APPLICATION)
    return datasets.write_parquet(
        repairs.repair_applications(history_df), output_path, REPAIRED
    )


def write_current_table(history_df: DataFrame, table_path: str) -> DataFrame:
    """Overwrite a keyed table with the latest version of each application in ``history_df``."""
    table = open_table(history_df.sparkSession, table_path, ["application_id"])
    _quarantine_null_ids(history_df, table)
    table.replace_reduced(
        history_df,
        lambda df, partition_cols: applications.get_current_rows(
            df, "stored", partition_cols
        ),
    )
    return table.read()


def merge_deliveries(
    spark: SparkSession, input_path: str, table_path: str
) -> DataFrame:
    """Upsert input files into the current applications table, and return the table.

    Only rows that supersede existing ones are written, so the result is independent of delivery order.
    """
    storage.require_disjoint_paths(spark, input_path, table_path)
    records_df = deliveries.read_csv_records(spark, input_path, schemas.APPLICATION)
    table = open_table(spark, table_path, ["application_id"])
    with deliveries.balance_file_partitions(spark):
        records_df = materialize(records_df, "records")
    incoming_df, _ = run_concurrently(
        spark,
        lambda: materialize(
            applications.get_current_rows(records_df, "delivered"), "delivered"
        ),
        lambda: _quarantine_null_ids(records_df, table),
    )
    table.upsert(
        applications.get_rows_to_upsert(incoming_df, table.read())
        if table.exists()
        else incoming_df
    )
    return table.read()


def _quarantine_null_ids(df: DataFrame, table: KeyedTable | CatalogTable) -> None:
    datasets.write_parquet(
        df.filter(col("application_id").isNull()), table.report_folder(), QUARANTINE
    )
