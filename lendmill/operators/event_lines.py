"""Validate JSON Lines files of loan events before publishing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from lendmill import schemas
from lendmill.functions import json_text, money
from lendmill.functions.identifiers import content_digest
from lendmill.operators.rows import with_column_evaluated_once, union_all
from lendmill.storage import MEBIBYTE

# Path of the event field used as the message key.
_KEY_PATH = ".application_id"


def drop_empty_lines(lines: DataFrame) -> DataFrame:
    """Drop empty lines. Whitespace-only lines are kept, and ``check`` reports them as invalid."""
    return lines.filter(col("line_text") != "")


def check(lines: DataFrame) -> DataFrame:
    """Validate each line, adding its ``message_key`` and a rejection ``reason`` (null if valid).

    A line must be exactly one strict JSON object whose ``application_id`` is a string, null or absent.
    Empty lines are allowed; whitespace-only lines are invalid.
    """
    text = col("line_text")
    parsed_json = col("_sealed")
    reason = (
        when(text == "", None)
        .when(~json_text.is_valid_json(parsed_json, text), "not_json")
        .when(~json_text.starts_with_brace(text), "not_object")
        .when(
            ~json_text.is_text_or_null(
                json_text.extract_json_value(parsed_json, _KEY_PATH)
            ),
            "id_not_text",
        )
    )
    key = json_text.extract_json_value(parsed_json, _KEY_PATH, "string")
    parsed_lines = with_column_evaluated_once(
        lines, "_sealed", json_text.parse_with_sentinel(text)
    )
    return parsed_lines.withColumns({"reason": reason, "message_key": key}).drop(
        "_sealed"
    )


def filter_invalid(checked_lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation and would block publishing."""
    return checked_lines.filter(col("reason").isNotNull()).select(
        *schemas.LINE.names, "reason"
    )


def filter_publishable(checked_lines: DataFrame) -> DataFrame:
    """Return the valid, non-empty lines in the schema that ``MessageLog.publish`` expects."""
    valid_lines = drop_empty_lines(checked_lines).filter(col("reason").isNull())
    return valid_lines.select(
        "file_name", "line_no", "message_key", col("line_text").alias("payload")
    )


def build_file_report(checked_lines: DataFrame) -> DataFrame:
    """Report each file's status and published volume. A file with any invalid line is rejected and publishes nothing."""
    metrics = {
        "events_count": count_if(col("line_text") != ""),
        "keyed_count": count("message_key"),
        "payload_bytes": F.sum(octet_length("line_text")),
    }
    per_file = checked_lines.groupBy("file_name").agg(
        F.min(when(col("reason").isNotNull(), col("line_no"))).alias(
            "first_invalid_line"
        ),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    is_rejected = col("first_invalid_line").isNotNull()
    return per_file.select(
        "file_name",
        when(is_rejected, "refused").otherwise("published").alias("status"),
        "first_invalid_line",
        *(when(is_rejected, 0).otherwise(col(name)).alias(name) for name in metrics),
    ).withColumn("payload_mib", _to_mebibytes(col("payload_bytes")))


def summarise_publication(report: DataFrame) -> DataFrame:
    """Aggregate ``build_file_report`` output into one row with file counts by status and the total published volume."""
    return report.agg(
        *(
            count_if(col("status") == status).alias(f"files_{status}")
            for status in ("published", "refused")
        ),
        *(
            zeroifnull(F.sum(name)).alias(name)
            for name in ("events_count", "keyed_count", "payload_bytes")
        ),
    ).withColumn("payload_mib", _to_mebibytes(col("payload_bytes")))


def summarise_publication_from_log(report: DataFrame, messages: DataFrame) -> DataFrame:
    """Like ``summarise_publication``, but compute the volume metrics from the ``messages`` written to the log."""
    message_metrics = messages.selectExpr(
        "1 AS events_count",
        "int(msg_key IS NOT NULL) AS keyed_count",
        "octet_length(msg_value) AS payload_bytes",
    )
    return summarise_publication(union_all([report.select("status"), message_metrics]))


def compute_payload_totals(messages: DataFrame) -> DataFrame:
    """Return one row with the number of publishable lines and their UTF-8 size, excluding line terminators."""
    return messages.agg(
        count("*").alias("events_count"),
        zeroifnull(F.sum(octet_length("payload"))).alias("payload_bytes"),
    ).withColumn("payload_mib", _to_mebibytes(col("payload_bytes")))


def find_missing_from_log(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the first occurrence of each publishable line whose payload is not yet in the message log.

    Only digests of the logged values are shuffled, and each task deduplicates them before the shuffle.
    """
    deduplicated = lines.groupBy(content_digest(col("payload")).alias("digest")).agg(
        F.min(struct("file_name", "line_no", "message_key", "payload")).alias("line")
    )
    logged_digests = messages.select(
        content_digest(col("msg_value")).alias("digest")
    ).distinct()
    return deduplicated.join(logged_digests, "digest", "left_anti").select("line.*")


def find_unsent_lines(lines: DataFrame, sent_messages: DataFrame) -> DataFrame:
    """Return the publishable lines not yet sent, matching on file name, line number and payload digest."""
    join_keys = ["file_name", "line_no", "digest"]
    hashed_lines = lines.withColumn("digest", content_digest(col("payload")))
    sent_keys = sent_messages.withColumn(
        "digest", content_digest(col("msg_value"))
    ).select(*join_keys)
    return hashed_lines.join(sent_keys, join_keys, "left_anti").drop("digest")


def _to_mebibytes(size: Column) -> Column:
    return money.rounded_ratio(size, lit(MEBIBYTE), 2)
