"""CSV dialect and strict type casting for input files."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, from_csv, when
from pyspark.sql.types import DataType, StringType, StructField, StructType

# Quotes inside a quoted field are escaped by doubling; backslashes are literal. A single line with more than
# maxColumns fields fails the entire read, so the limit is set far above Spark's default of 20,480.
DIALECT = {"quote": '"', "escape": '"', "mode": "PERMISSIVE", "maxColumns": "500000"}

# Corrupt record field in the ``split_record`` struct, populated when a line has too few or too many fields.
MISCOUNTED = "_miscounted"

# Valid formats by type. A plain cast would also accept padded numbers, "5d", "NaN", "yes" and "1".
_SPELLINGS = {
    "integer": r"\A[+-]?\d++\z",
    "double": r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z",
    "boolean": r"\A(?i:true|false)\z",
}


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only spaces, tabs and line endings."""
    return ~line.rlike(r"[^ \t\r\n]")


def to_string_schema(schema: StructType) -> StructType:
    """Return a schema with the same column names, all typed as strings."""
    return StructType([StructField(name, StringType()) for name in schema.names])


def build_csv_options(options: Mapping[str, str] | None = None) -> dict[str, str]:
    """Merge Spark CSV reader options over ``DIALECT``. Empty fields stay null regardless of ``nullValue``."""
    merged_options = {
        name.lower(): value for name, value in {**DIALECT, **(options or {})}.items()
    }
    return {"emptyvalue": merged_options.get("nullvalue", ""), **merged_options}


def split_record(
    line: Column, schema: StructType, options: Mapping[str, str] | None = None
) -> Column:
    """Parse a CSV line into a struct of string fields, matched by position. Empty and missing fields are null."""
    string_schema = to_string_schema(schema).add(MISCOUNTED, StringType())
    return from_csv(
        line,
        string_schema.simpleString(),
        {**build_csv_options(options), "columnNameOfCorruptRecord": MISCOUNTED},
    )


def cast_field(text: Column, kind: DataType) -> Column:
    """Cast a string field to the given type, returning null if its format is invalid for that type."""
    if isinstance(kind, StringType):
        return text
    pattern = _SPELLINGS.get(kind.typeName())
    return (
        when(text.rlike(pattern), text.try_cast(kind))
        if pattern
        else text.try_cast(kind)
    )


def is_invalid_for_type(text: Column, kind: DataType) -> Column:
    """Return whether ``cast_field`` would turn a non-null value into null."""
    return text.isNotNull() & cast_field(text, kind).isNull()


def typed_fields(schema: StructType) -> list[Column]:
    """Cast the string columns named in ``schema`` to their declared types."""
    return [
        cast_field(col(field.name), field.dataType).alias(field.name)
        for field in schema
    ]
