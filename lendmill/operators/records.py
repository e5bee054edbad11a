"""Parse CSV records from numbered lines, for jobs that need each record's source file and line number."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline
from pyspark.sql.types import StructType

from lendmill.functions import csv_text
from lendmill.scratch import materialize


def split_lines(
    lines: DataFrame, schema: StructType, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Split the CSV records in ``read_lines`` output into string fields, keeping the line columns.

    The first non-blank line of each file is skipped as its header, regardless of content. Every later
    non-blank line is treated as a record, including repeated headers.
    """
    non_blank_lines = lines.filter(~csv_text.is_blank(col("line_text")))
    headers = (
        non_blank_lines.groupBy("file_name", "part_no")
        .agg(F.min("line_no").alias("line_no"))
        .drop("part_no")
    )
    records = non_blank_lines.join(
        materialize(headers, "headers"), ["file_name", "line_no"], "left_anti"
    )
    fields = inline(array(csv_text.split_record(col("line_text"), schema, options)))
    return records.select("file_name", "line_no", "line_text", fields)


def parse_typed_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return the records from ``split_lines`` with their fields cast to the types in ``schema``."""
    return split_lines(lines, schema).select(
        "file_name", "line_no", "line_text", *csv_text.typed_fields(schema)
    )
