"""Read corpus tables. ``data_dir`` is a directory of ``<table>.parquet`` or a ``.json`` manifest of table paths."""

from pyspark.sql import DataFrame, SparkSession

from lendmill.plans.tables import get_table_path


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``embeddings`` or ``pages`` from Parquet."""
    return spark.read.parquet(get_table_path(spark, data_dir, table))
