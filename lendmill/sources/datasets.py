"""Read and write whole datasets as Parquet, CSV or JSON Lines.

Writers take an output directory and a dataset name. They overwrite only the named dataset, and fail
if its directory contains anything that was not written by a Spark job.
"""

import math
import re
from collections.abc import Sequence
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from lendmill import storage
from lendmill.sources.flat_table import Layout
from lendmill.sources.keyed_table import KeyedTable

# Standard CSV: a header, doubled quotes and untrimmed values. Null is an empty field; an empty string is "".
_EXPORT_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}

# A multiline CSV file is not splittable and is read by a single task, so cap the size of each exported file.
_EXPORT_ROWS_PER_FILE = 1_000_000

# Spark's minimum split size for a scan task, which is also its estimated cost of opening a file.
_LEAST_TASK_BYTES = 4 * storage.MEBIBYTE
# Maximum output partitions per scan task, so that a tiny input does not produce one file per cluster core.
_MAX_FAN_OUT = 16

# Partition column for streams that write each micro-batch to its own directory.
BATCH = "batch_no"

_WRITTEN_BY_SPARK = re.compile(
    r"part-\d+.*|_SUCCESS|_temporary|\.spark-staging.*|\..*\.crc"
)


def read_dataset(
    spark: SparkSession, location: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet directory, a keyed table or a catalog table given as ``table:NAME``.

    Columns are matched by name across files. For streaming output, only committed files are read and the batch
    column is dropped. Passing ``schema`` selects columns and avoids inspecting every file to merge schemas. Without
    it, a directory with no data files raises ``FileNotFoundError``.
    """
    if (df := _read_table(spark, location)) is not None:
        return df if schema is None else df.select(*schema.names).to(schema)
    reader = (
        spark.read.option("mergeSchema", True)
        if schema is None
        else spark.read.schema(schema)
    )
    path = Layout.of(spark, location).path(location)
    try:
        df = reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise FileNotFoundError(
                f"There are no Parquet files in {location}"
            ) from error
        raise
    return (
        df.drop(BATCH)
        if BATCH in df.columns and storage.exists(spark, get_batch_folder(path, 0))
        else df
    )


def get_batch_folder(dataset: str, batch_no: int) -> str:
    """Return the partition directory for a micro-batch."""
    return storage.join_path(dataset, f"{BATCH}={batch_no}")


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, **options: object
) -> DataFrame:
    """Stream a Parquet file, or files landing in a directory, oldest first. ``options`` go to the file source."""
    if _read_table(spark, path) is not None:
        raise ValueError(
            f"{path} is a table whose rows can change; only Parquet files can be streamed"
        )
    reader = spark.readStream.schema(schema).options(
        maxFileAge=storage.ANY_FILE_AGE, **options
    )
    return reader.parquet(
        path if storage.is_folder(spark, path) else storage.to_glob_pattern(spark, path)
    )


def repartition_if_small(rows: DataFrame, path: str) -> DataFrame:
    """Repartition ``rows`` to increase parallelism if scanning ``path`` would leave at least half the cores idle.

    Text compresses about 10x in Parquet, so a split that is quick to read can take seconds to parse or format.
    Large inputs are returned unchanged, and only their first few files are listed to detect this.
    """
    if path.startswith(storage.CATALOG_PREFIX):
        return rows
    spark = rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    num_scan_tasks = 0
    for size in filter(None, storage.file_sizes(spark, path)):
        num_scan_tasks += math.ceil(size / _LEAST_TASK_BYTES)
        if num_scan_tasks > num_cores / 2:
            return rows
    return rows.repartition(min(num_cores, max(num_scan_tasks, 1) * _MAX_FAN_OUT))


def write_parquet(
    rows: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str] = (),
    rows_per_file: int = 0,
) -> DataFrame:
    """Overwrite a Parquet dataset and return the rows read back from it."""
    path = storage.join_path(folder, name)
    _overwrite_writer(rows, path, partition_by).option(
        "maxRecordsPerFile", rows_per_file
    ).parquet(path)
    quoted_columns = (f"`{column.replace('`', '``')}`" for column in rows.columns)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*quoted_columns)
    )


def write_csv(
    rows: DataFrame, folder: str, name: str, single_file: bool = False
) -> DataFrame:
    """Overwrite a CSV export and return the rows read back from it.

    ``single_file`` writes all rows in a single task; use it for tools that only accept a single-file upload.
    """
    path = storage.join_path(folder, name)
    writer = _overwrite_writer(
        rows.repartition(1) if single_file else rows, path
    ).options(**_EXPORT_DIALECT)
    writer.option("maxRecordsPerFile", 0 if single_file else _EXPORT_ROWS_PER_FILE).csv(
        path
    )
    return read_csv(rows.sparkSession, path, rows.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a ``write_csv`` export, distinguishing nulls, empty strings and the literal string NULL."""
    # Spark converts even quoted strings matching nullValue to null, so use a sentinel that no row contains.
    reader = spark.read.schema(schema).options(
        **_EXPORT_DIALECT, multiLine=True, nullValue=uuid4().hex
    )
    return reader.csv(path)


def write_json_lines(payloads_df: DataFrame, folder: str, name: str) -> str:
    """Overwrite a dataset of UTF-8 files with one ``payload`` per line, and return its path."""
    path = storage.join_path(folder, name)
    _overwrite_writer(payloads_df.select("payload"), path).text(path)
    return path


def _read_table(spark: SparkSession, location: str) -> DataFrame | None:
    if location.startswith(storage.CATALOG_PREFIX):
        return spark.table(location.removeprefix(storage.CATALOG_PREFIX))
    if (
        storage.is_folder(spark, location)
        and (table := KeyedTable(spark, location)).exists()
    ):
        return table.read()
    return None


def _overwrite_writer(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    for name in storage.list_names(rows.sparkSession, path):
        is_partition = "=" in name and name.partition("=")[0] in rows.columns
        if not (is_partition or _WRITTEN_BY_SPARK.fullmatch(name)):
            raise FileExistsError(
                f"{path} holds {name}, which is not part of an earlier output"
            )
    # Static overwrite mode also removes existing partitions that are absent from the new data.
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
    )
