"""Jobs that build dashboard data from cleaned applications and flattened loan events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, zeroifnull

from lendmill import storage
from lendmill.concurrency import map_concurrently
from lendmill.functions import money
from lendmill.operators import charts
from lendmill.operators.rows import union_all
from lendmill.sources import datasets

APPLICATIONS = "applications_cleaned"
EVENTS = "loan_events_flattened"
CHARTS = "dashboard_charts"

# The column summed for each export's control total.
_CONTROL_AMOUNTS = {APPLICATIONS: "requested_amount", EVENTS: "loan_amount"}


def export(
    spark: SparkSession,
    applications_path: str,
    events_path: str,
    output_path: str,
    single_file: bool = False,
) -> DataFrame:
    """Overwrite both tables' CSV exports under ``output_path``, then read back and summarize each one."""
    source_paths = {APPLICATIONS: applications_path, EVENTS: events_path}
    for name in source_paths:
        storage.require_disjoint_paths(
            spark, applications_path, storage.join_path(output_path, name)
        )
        storage.require_disjoint_paths(
            spark, events_path, storage.join_path(output_path, name)
        )
    tables = {
        name: datasets.read_dataset(spark, source_path)
        for name, source_path in source_paths.items()
    }

    def export_table(name: str) -> DataFrame:
        return export_dataset(
            tables[name],
            output_path,
            name,
            single_file,
            _control_totals(_CONTROL_AMOUNTS[name]),
        )

    return union_all(map_concurrently(spark, export_table, tables))


def export_dataset(
    df: DataFrame,
    output_path: str,
    name: str,
    single_file: bool = False,
    control_totals: Sequence[Column] = (),
) -> DataFrame:
    """Overwrite a CSV export and return a one-row summary of its row count, columns, ``control_totals`` and size."""
    exported_df = datasets.write_csv(df, output_path, name, single_file)
    size_bytes = storage.size_bytes(
        df.sparkSession, storage.join_path(output_path, name)
    )
    return exported_df.agg(
        lit(name).alias("dataset"),
        count("*").alias("rows_count"),
        lit(len(exported_df.columns)).alias("columns_count"),
        lit(",".join(exported_df.columns)).alias("column_names"),
        *control_totals,
        lit(size_bytes / storage.MEBIBYTE).alias("size_mib"),
    )


def refresh(
    spark: SparkSession, applications_path: str, events_path: str, output_path: str
) -> DataFrame:
    """Read the applications and events tables and pass them to ``write_chart_data``."""
    return write_chart_data(
        datasets.read_dataset(spark, applications_path),
        datasets.read_dataset(spark, events_path),
        output_path,
    )


def write_chart_data(
    applications_df: DataFrame, events_df: DataFrame, output_path: str
) -> DataFrame:
    """Overwrite the dataset for the six charts under ``output_path``, and return it."""
    return datasets.write_parquet(
        charts.build_all_charts(applications_df, events_df), output_path, CHARTS
    )


def _control_totals(amount_col: str) -> list[Column]:
    total = money.sum_to_number(money.exact_sum(col(amount_col).cast("double")))
    return [
        count_distinct("application_id").alias("applications_count"),
        zeroifnull(total).alias("amount_total"),
    ]
