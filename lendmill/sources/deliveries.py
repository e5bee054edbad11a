"""Readers for delivered text files: CSV with a header row, and JSON Lines.

An input path may be

* a file, a directory or a glob pattern. Files are named by their path relative to the base directory, and a
  ``file_name=NAME`` subdirectory is treated as one large file split into part files, ordered by path;
* an archive: Parquet with the columns of ``schemas.LINE``, identified by the ``.parquet`` extension.
"""

import re
from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dense_rank,
    floor,
    lit,
    lpad,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    struct,
    substr,
    substring_index,
    try_url_decode,
    when,
)
from pyspark.sql.types import StructType

from lendmill import schemas, storage
from lendmill.functions import csv_text
from lendmill.operators import records
from lendmill.scratch import materialize
from lendmill.session import with_defaults
from lendmill.sources import datasets

_HEADER_FILE_OPTIONS = {"header": True, "recursiveFileLookup": True}
_SCHEME_AND_HOST_PATTERN = r"^[^/]*(?://[^/]*)?"
_PARTITION_PREFIX = "file_name="
# Partition directory that Spark uses when the file name is empty.
_DEFAULT_PARTITION_DIR = f"{_PARTITION_PREFIX}__HIVE_DEFAULT_PARTITION__/"


def balance_file_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which actions balance input files across tasks by size.

    By default Spark adds an open cost of 4 MiB per file. Parsing text costs far more than opening a file, so this
    causes skew: one task gets all the large files of a delivery, while the others get only tiny ones.
    """
    return with_defaults(spark, {"spark.sql.files.openCostInBytes": "128k"})


def read_csv_records(
    spark: SparkSession,
    path: str,
    schema: StructType,
    options: Mapping[str, str] | None = None,
    full_names: bool = False,
) -> DataFrame:
    """Read CSV files with headers as typed records, each with its source ``file_name``.

    Fields are mapped by position. Empty, missing or unparseable fields become null, and the record is kept.
    ``options`` are Spark CSV reader options. With ``full_names``, files outside an archive are named by their
    full path, which does not depend on how the input was specified.
    """
    if _is_archive(path):
        fields_df = records.split_lines(read_lines(spark, path), schema, options)
    else:
        reader = spark.read.format("csv").schema(csv_text.to_string_schema(schema))
        raw_df = _load(
            reader.options(
                **_HEADER_FILE_OPTIONS | csv_text.build_csv_options(options)
            ),
            path,
        )
        file_uri = col("_metadata.file_path")
        file_name = (
            regexp_replace(file_uri, "^([^/]*)/+", "$1/")
            if full_names
            else _file_name(spark, path, file_uri)
        )
        fields_df = raw_df.withColumn("file_name", file_name)
    return fields_df.select("file_name", *csv_text.typed_fields(schema))


def stream_csv_records(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    max_files: int | None = None,
) -> DataFrame:
    """Stream typed records from CSV files with headers landing in a directory, up to ``max_files`` per micro-batch."""
    reader = spark.readStream.schema(csv_text.to_string_schema(schema)).options(
        **_HEADER_FILE_OPTIONS, **csv_text.DIALECT
    )
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return (
        reader.option("maxFileAge", storage.ANY_FILE_AGE)
        .csv(input_dir)
        .select(*csv_text.typed_fields(schema))
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line verbatim, returning the ``schemas.LINE`` columns and the ``part_no`` of its part file."""
    return (
        _read_archived_lines(spark, path)
        if _is_archive(path)
        else materialize_lines(spark, path, lambda df: df)
    )


def materialize_lines(
    spark: SparkSession, path: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Materialize the rows of ``read_lines``, plus the columns that ``transform`` derives from each ``line_text``.

    Large files are read in parallel blocks. A line's number is its position in its block plus the line count
    of the preceding blocks, so no task has to read a whole file and the text is never shuffled by file.
    """
    if _is_archive(path):
        return materialize(transform(_read_archived_lines(spark, path)), "lines")
    raw_df = _load(spark.read.format("text").option("recursiveFileLookup", True), path)
    block_keys = ("file_path", "file_block_start")
    lines_df = raw_df.select(
        *(f"_metadata.{name}" for name in block_keys),
        monotonically_increasing_id().alias("scan_no"),
        col("value").alias("line_text"),
    )
    with balance_file_partitions(spark):
        lines_df = materialize(transform(lines_df), "lines")
    file_window = Window.partitionBy("file_name")
    block_offsets_df = (
        lines_df.groupBy(*block_keys)
        .agg(count("*").alias("lines"), F.max("scan_no").alias("last_scan_no"))
        .withColumn("file_name", _file_name(spark, path, col("file_path")))
        .select(
            *block_keys,
            "file_name",
            (
                F.sum("lines").over(file_window.orderBy(*block_keys))
                - col("last_scan_no")
            ).alias("shift"),
            dense_rank().over(file_window.orderBy("file_path")).alias("part_no"),
        )
    )
    joined_df = lines_df.join(materialize(block_offsets_df, "blocks"), list(block_keys))
    return joined_df.withColumn("line_no", col("scan_no") + col("shift")).drop(
        *block_keys, "scan_no", "shift"
    )


def unpack(
    lines_df: DataFrame, output_dir: str, headed: bool, part_lines: int = 200_000
) -> None:
    """Append archived files to a directory as text, each split into part files of about ``part_lines`` lines.

    With ``headed``, every part starts with its file's header row, so any CSV reader can read it.
    """
    part_index = floor((col("line_no") - 1) / part_lines)
    parts_df = lines_df.select(*schemas.LINE.names, part_index.alias("part"))
    if headed:
        non_blank_df = parts_df.filter(~csv_text.is_blank(col("line_text")))
        first_lines_df = non_blank_df.groupBy("file_name", "part").agg(
            F.min(struct("line_no", "line_text")).alias("first")
        )
        headers_df = first_lines_df.withColumn(
            "header", F.min("first").over(Window.partitionBy("file_name"))
        )
        parts_df = parts_df.unionByName(
            headers_df.filter("header != first").select("file_name", "header.*", "part")
        )
    (
        parts_df.repartition("file_name", "part")
        .withColumn("part", lpad(col("part").cast("string"), 19, "0"))
        .sortWithinPartitions("file_name", "part", "line_no")
        .drop("line_no")
        .write.mode("append")
        .partitionBy("file_name", "part")
        .text(output_dir)
    )


def _is_archive(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _read_archived_lines(spark: SparkSession, path: str) -> DataFrame:
    lines_df = _load(spark.read.format("parquet").schema(schemas.LINE), path)
    return datasets.repartition_if_small(lines_df, path).withColumn("part_no", lit(1))


def _load(reader: DataFrameReader, path: str) -> DataFrame:
    try:
        return reader.load(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"The input {path} does not exist") from error
        raise


def _file_name(spark: SparkSession, path: str, file_uri: Column) -> Column:
    """Return the file name relative to ``path``, undoing both Spark's URI encoding and its partition value escaping."""
    depth = (
        re.sub(_SCHEME_AND_HOST_PATTERN, "", storage.base_folder(spark, path))
        .rstrip("/")
        .count("/")
    )
    relative_path = _url_decode(
        regexp_replace(
            file_uri, f"{_SCHEME_AND_HOST_PATTERN}(?:/[^/]+){{{depth}}}/", ""
        )
    )
    partition_value = substr(
        substring_index(relative_path, "/", 1), lit(len(_PARTITION_PREFIX) + 1)
    )
    return (
        when(relative_path.startswith(_DEFAULT_PARTITION_DIR), "")
        .when(relative_path.startswith(_PARTITION_PREFIX), _url_decode(partition_value))
        .otherwise(relative_path)
    )


def _url_decode(text: Column) -> Column:
    decoded = try_url_decode(replace(text, lit("+"), lit("%2B")))
    return when(text.contains("%"), coalesce(decoded, text)).otherwise(text)
