"""Round-trip queries for every source and sink: each writes a table and returns the data read back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from lendmill import schemas
from lendmill.jobs import calls as call_jobs
from lendmill.jobs import dashboard as dashboard_jobs
from lendmill.operators import event_lines, events
from lendmill.plans import tables
from lendmill.plans.events import NEST_LOAN_EVENTS_SQL
from lendmill.plans.sql_views import CLEANED_SQL, MESSAGES_SQL, PUBLISHABLE_LINES_SQL
from lendmill.scratch import materialize, create_scratch_folder, allocate_scratch_paths
from lendmill.sources import datasets, deliveries
from lendmill.sources.message_log import StoredLog
from lendmill.streaming import ingest, runner


def parquet_sink_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned applications to Parquet in overwrite mode, partitioned by month, and read them back."""
    cleaned_df = tables.read_cleaned_applications(spark, data_dir)
    return datasets.write_parquet(
        cleaned_df, create_scratch_folder(spark, "cleaned"), "by_month", ["event_month"]
    )


PARQUET_SINK_OVERWRITE_SQL = f"SELECT * FROM {CLEANED_SQL}"


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned applications to CSV and read them back."""
    return datasets.write_csv(
        tables.read_cleaned_applications(spark, data_dir, spread=True),
        create_scratch_folder(spark, "export"),
        "cleaned",
    )


CSV_EXPORT_SQL = f"SELECT * FROM {CLEANED_SQL}"


def export_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the calls to CSV and return a summary of the export's rows, columns and size."""
    return dashboard_jobs.export_dataset(
        tables.calls(spark, data_dir), create_scratch_folder(spark, "export"), "calls"
    )


def jsonl_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every line of the event text files verbatim, with its file name and line number."""
    input_dir = tables.unpack_archive(spark, data_dir, "loan_event_lines", headed=False)
    return deliveries.read_lines(spark, input_dir).select(*schemas.LINE.names)


JSONL_SCAN_SQL = """
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS line_no, line_text
    FROM loan_event_lines"""


def jsonl_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the nested loan events, write them as JSON Lines and read them back."""
    nested_df = events.nest_events(tables.read_flat_rows(spark, data_dir))
    return spark.read.text(
        datasets.write_json_lines(
            nested_df, create_scratch_folder(spark, "nested"), "events"
        )
    ).toDF("payload")


JSONL_SINK_SQL = f"SELECT payload FROM ({NEST_LOAN_EVENTS_SQL})"


def keyed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all valid event lines to a message log and return each message's key and value."""
    log = StoredLog(spark, create_scratch_folder(spark, "log"))
    checked_df = event_lines.check(
        tables.read_archive_lines(spark, data_dir, "loan_event_lines", spread=True)
    )
    log.publish(materialize(event_lines.filter_publishable(checked_df), "valid"))
    key = col("msg_key").cast("string").alias("message_key")
    return log.read().select(key, events.payload_text().alias("payload"))


KEYED_PUBLISH_SQL = f"SELECT message_key, payload FROM {PUBLISHABLE_LINES_SQL}"


def keyed_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calls as a new table of the catalog, stored once their key is known to be filled and unique."""
    with tables.scratch_table(spark, "calls") as table:
        return materialize(
            call_jobs.overwrite_table(tables.calls(spark, data_dir), table), "calls"
        )


KEYED_TABLE_LOAD_SQL = "SELECT * FROM calls"


def table_snapshot_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the calls into a catalog table, export a CSV snapshot and read it back."""
    with tables.scratch_table(spark, "calls") as table:
        call_jobs.overwrite_table(tables.calls(spark, data_dir), table)
        return call_jobs.snapshot(
            spark, table, create_scratch_folder(spark, "snapshot")
        )


TABLE_SNAPSHOT_CSV_SQL = "SELECT * FROM calls"


def parquet_stream_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the calls to a Parquet sink and read them back through its commit log."""
    checkpoint_dir, output_dir = allocate_scratch_paths(spark, "checkpoint", "calls")
    stream_df = datasets.stream_parquet(
        spark, tables.get_table_path(spark, data_dir, "calls"), schemas.CALL
    )
    runner.append_to_parquet(stream_df, checkpoint_dir, output_dir)
    return spark.read.schema(schemas.CALL).parquet(output_dir)


PARQUET_STREAM_SINK_SQL = "SELECT * FROM calls"


def stream_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log to an archive until caught up, then return the message count and last offset per partition."""
    archive = StoredLog(
        spark, tables.drain_stream(spark, data_dir, ingest.archive_messages)
    )
    return (
        archive.read()
        .groupBy(*schemas.LOG_PARTITION)
        .agg(
            count("*").alias("messages_count"), F.max("msg_offset").alias("last_offset")
        )
    )


STREAM_DRAIN_SQL = f"""
    SELECT topic, msg_partition, count(*) AS messages_count, max(msg_offset) AS last_offset
    FROM {MESSAGES_SQL} GROUP BY ALL"""
