"""Column expressions and joins shared by the document operators."""

import string
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    transform,
    translate,
    xxhash64,
)

from lendmill.operators.rows import with_column_evaluated_once


def document_key() -> Column:
    """Return the composite document key: the id, plus a hash of the text in case the id is null or duplicated.

    Keys sort by id, nulls first. Unlike the id alone, they are null-safe in joins.
    """
    return F.struct(
        col("doc_id").alias("doc_id"), xxhash64("text").alias("variant")
    ).alias("key")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so the result is independent of locale and Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. In a lambda, Spark would recompute or copy it per element."""
    return transform(array(value), lambda bound: func(bound))[0]


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with an input column."""
    return f"_{uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Compute a struct once and add its fields as columns."""
    struct_col = temp_column_name()
    return _flatten_struct(
        with_column_evaluated_once(df, struct_col, struct), struct_col
    )


def join_results(df: DataFrame, results: DataFrame, key: Column) -> DataFrame:
    """Left join ``results``, which must be unique on its ``key`` column, and add its other columns to ``df``.

    Results grow with the corpus and take far more memory than their file size suggests, so they are never broadcast.
    """
    join_key = temp_column_name()
    struct_col = temp_column_name()
    packed = results.select(
        col("key").alias(join_key),
        F.struct(*results.drop("key").columns).alias(struct_col),
    )
    return _flatten_struct(
        df.withColumn(join_key, key)
        .join(packed.hint("merge"), join_key, "left")
        .drop(join_key),
        struct_col,
    )


def select_kept_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row per document whose ``key`` is marked ``kept`` in ``decisions``."""
    join_key = temp_column_name()
    kept_keys = decisions.filter("kept").select(col("key").alias(join_key))
    deduplicated = documents.withColumn(join_key, document_key()).dropDuplicates(
        [join_key]
    )
    return deduplicated.join(kept_keys, join_key, "left_semi").drop(join_key)


def _flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    return df.withColumns(
        {
            field: col(struct_col)[field]
            for field in df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)
