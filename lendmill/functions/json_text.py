"""Strict JSON validation built on Spark's variant type.

Spark's parser stops after the first value and ignores trailing content. To detect this, the input is
wrapped in an array with its own hash appended as a *sentinel*. The input is exactly one JSON value
only if the second element of the parsed array equals that hash.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    schema_of_variant,
    substring_index,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)


def parse_with_sentinel(text: Column) -> Column:
    """Parse a JSON string with its sentinel appended, for use with ``is_valid_json`` and ``extract_json_value``."""
    return try_parse_json(concat(lit("["), text, lit(","), xxhash64(text), lit("]")))


def is_valid_json(parsed: Column, text: Column) -> Column:
    """Return whether the string passed to ``parse_with_sentinel`` is exactly one valid JSON value. Never null."""
    return try_variant_get(parsed, "$[1]", "long").eqNullSafe(xxhash64(text))


def extract_json_value(
    parsed: Column, path: str = "", data_type: str = "variant"
) -> Column:
    """Extract the root value, or the value at ``path`` (e.g. ``.name``), from a valid ``parse_with_sentinel`` result."""
    return try_variant_get(parsed, f"$[0]{path}", data_type)


def starts_with_brace(text: Column) -> Column:
    """Return whether the first token of a JSON string is ``{``."""
    return text.startswith("{") | text.rlike(r"\A[ \t\r\n]*+\{")


def is_json_object(text: Column) -> Column:
    """Return whether a string is exactly one valid JSON object."""
    return starts_with_brace(text) & is_valid_json(parse_with_sentinel(text), text)


def json_type(value: Column) -> Column:
    """Return a variant's JSON type, or null for SQL null.

    The type is one of ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``.
    """
    type_name = lower(substring_index(schema_of_variant(value), "<", 1))
    return (
        when(type_name.isin("object", "array", "string", "boolean"), type_name)
        .when(type_name == "void", "null")
        .when(type_name.isNotNull(), "number")
    )


def is_text_or_null(value: Column) -> Column:
    """Return whether a variant is a JSON string or a JSON null. The result is null for SQL null."""
    return schema_of_variant(value).isin("STRING", "VOID")


def json_object_to_map(value: Column) -> Column:
    """Cast a variant to a map of its fields, or null if it is not a JSON object."""
    return value.try_cast("map<string, variant>")
