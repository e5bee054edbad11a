"""Append-only streaming ingestion jobs. ``messages`` is the DataFrame returned by ``MessageLog.stream``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when, zeroifnull
from pyspark.sql.types import StructType

from lendmill import schemas, storage
from lendmill.operators import applications, customers, events
from lendmill.operators.skew import look_up
from lendmill.scratch import cached, materialize
from lendmill.sources import datasets, deliveries
from lendmill.sources.flat_table import Layout
from lendmill.sources.message_log import DEFAULT_BATCH_MESSAGES
from lendmill.streaming import runner

# Output subdirectories for streams that write multiple datasets.
FLAT = "flat"
RECEIPTS = "receipts"
DEAD_LETTERS = "dead_letters"

# Flags rows of an upgraded flat table that were backfilled after their initial write.
BACKFILLED = "backfilled"


def flatten_events(
    messages: DataFrame,
    checkpoint: str,
    output: str,
    max_messages: int | None = DEFAULT_BATCH_MESSAGES,
    time_format: str | None = None,
) -> None:
    """Append one row per loan event document to a Parquet table, including fields added by schema evolution."""
    if storage.exists(
        messages.sparkSession, storage.join_path(output, "_spark_metadata")
    ):
        raise FileExistsError(
            f"{output} has a commit log that would hide new batches; continue in a new output"
        )
    layout = Layout.of(messages.sparkSession, output)
    flag_columns = {BACKFILLED: lit(False)} if layout.fields else {}

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        if batch_no >= layout.next_batch:
            flat_df = events.flatten_messages(
                batch_df, time_format, layout.fields
            ).withColumns(flag_columns)
            runner.write_batch(flat_df, layout.path(output), batch_no)

    runner.for_each_limited_batch(
        _select_message_values(messages),
        checkpoint,
        output,
        process_batch,
        max_messages,
    )


def archive_messages(messages: DataFrame, checkpoint: str, output: str) -> None:
    """Append raw messages to a Parquet directory so ``StoredLog`` can replay them after broker retention expires."""
    runner.append_to_parquet(messages, checkpoint, output)


def flatten_with_receipts(
    messages: DataFrame,
    checkpoint: str,
    output: str,
    max_messages: int | None = DEFAULT_BATCH_MESSAGES,
) -> None:
    """Append flattened rows to ``flat``, and each consumed message's log position and timestamp to ``receipts``.

    Blank messages produce no flattened rows, so missing offsets can only be detected from the receipts.
    """

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        runner.write_batch(
            events.flatten_messages(batch_df), storage.join_path(output, FLAT), batch_no
        )
        runner.write_batch(
            batch_df.select(*schemas.LOG_ORDER),
            storage.join_path(output, RECEIPTS),
            batch_no,
        )

    runner.for_each_limited_batch(
        _select_message_values(messages),
        checkpoint,
        output,
        process_batch,
        max_messages,
    )


def read_receipts(spark: SparkSession, output: str) -> DataFrame:
    """Read each message's log position, timestamp and ``batch_no`` from a ``flatten_with_receipts`` output."""
    receipt_schema = StructType([schemas.MESSAGE[name] for name in schemas.LOG_ORDER])
    return runner.read_batches(
        spark, storage.join_path(output, RECEIPTS), receipt_schema
    )


def count_rows_per_message(spark: SparkSession, output: str) -> DataFrame:
    """Return each message's ``flat_rows`` count and ``batch_no`` from a ``flatten_with_receipts`` output."""
    join_keys = list(schemas.LOG_POSITION)
    receipts_df = read_receipts(spark, output)
    schema = receipts_df.select(*join_keys).toDF(*events.FLAT_POSITION_COLUMNS).schema
    counts_df = (
        runner.read_batches(spark, storage.join_path(output, FLAT), schema)
        .groupBy(*events.FLAT_POSITION_COLUMNS)
        .count()
    )
    return receipts_df.join(
        counts_df.toDF(*join_keys, "stored"), join_keys, "left"
    ).select(
        *join_keys, zeroifnull("stored").cast("int").alias("flat_rows"), "batch_no"
    )


def route_dead_letters(
    messages: DataFrame,
    checkpoint: str,
    output: str,
    max_messages: int | None = DEFAULT_BATCH_MESSAGES,
) -> None:
    """Flatten valid messages into ``flat``, and append invalid ones to ``dead_letters`` with a rejection reason."""
    is_invalid = col("reason").isNotNull()
    columns = (
        *schemas.LOG_ORDER,
        *events.EVENT_PATHS,
        "reason",
        when(is_invalid, col("payload")).alias("payload"),
    )

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        with cached(
            events.decode(batch_df)
            .withColumn("reason", _dead_letter_reason())
            .select(*columns)
        ) as df:
            invalid_df = df.filter(is_invalid).select(
                *schemas.LOG_POSITION, "msg_timestamp", "payload", "reason"
            )
            runner.write_batch(
                events.flatten(df.filter(~is_invalid)),
                storage.join_path(output, FLAT),
                batch_no,
            )
            runner.write_batch(
                invalid_df, storage.join_path(output, DEAD_LETTERS), batch_no
            )

    runner.for_each_limited_batch(
        _select_message_values(messages),
        checkpoint,
        output,
        process_batch,
        max_messages,
    )


def read_dead_letters(spark: SparkSession, output: str) -> DataFrame:
    """Read the log position, timestamp, ``payload`` and ``reason`` of messages rejected by ``route_dead_letters``."""
    return datasets.read_dataset(spark, storage.join_path(output, DEAD_LETTERS))


def enrich_with_history(
    messages: DataFrame,
    history_df: DataFrame,
    checkpoint: str,
    output: str,
    max_messages: int | None = None,
) -> None:
    """Enrich each event with a summary of its customer's application history and append it to ``output``.

    The history is aggregated to one row per customer once per run. Each micro-batch first filters that table to
    its own customers with a semi join, because a plain left join would shuffle all customers for every small batch.
    """
    summary_df = materialize(customers.summarise_history(history_df), "history")
    fields = ("application_id", "customer_id", "scoring_score")

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        events_df = materialize(
            events.parse(batch_df, fields).select(*schemas.LOG_POSITION, *fields),
            "arrived",
        )
        lookup_df = summary_df.join(
            events_df.select("customer_id").distinct(), "customer_id", "left_semi"
        )
        enriched_df = look_up(
            events_df, materialize(lookup_df, "known"), ["customer_id"], "left"
        )
        df = enriched_df.fillna(0, ["history_count", "history_rejected"])
        runner.write_batch(
            df.select(*events_df.columns, *summary_df.drop("customer_id").columns),
            output,
            batch_no,
        )

    runner.for_each_limited_batch(
        _select_message_values(messages),
        checkpoint,
        output,
        process_batch,
        max_messages,
    )


def ingest_application_files(
    spark: SparkSession,
    folder: str,
    checkpoint: str,
    output: str,
    max_files: int | None = None,
) -> None:
    """Append the cleaned records of every CSV file that has landed in ``folder`` since the last run."""
    storage.require_disjoint_paths(spark, folder, output)
    storage.require_disjoint_paths(spark, folder, checkpoint)
    records_df = deliveries.stream_csv_records(
        spark, folder, schemas.APPLICATION, max_files
    )
    with deliveries.balance_file_partitions(spark):
        runner.append_to_parquet(applications.clean(records_df), checkpoint, output)


def _select_message_values(messages: DataFrame) -> DataFrame:
    return messages.select(*schemas.LOG_ORDER, "msg_value")


def _dead_letter_reason() -> Column:
    return (
        when(~col("is_event"), "empty")
        .when(~col("is_object"), "malformed")
        .when(col("application_id").isNull(), "no_application_id")
        .when(col("loan_amount").isNull(), "bad_amount")
        .when(col("submitted_at").isNull(), "bad_submitted_at")
    )
