"""Stateful streaming jobs backed by Spark's state store. They use no watermark, so late events are never dropped."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode_outer,
    lit,
    timestamp_seconds,
    zeroifnull,
)

from lendmill import schemas
from lendmill.functions import times
from lendmill.functions.identifiers import content_digest
from lendmill.operators import events
from lendmill.sources.keyed_table import KeyedTable
from lendmill.streaming import runner


def drop_replays(messages: DataFrame, checkpoint: str, output: str) -> None:
    """Append events deduplicated by message value. State stores only digests, and duplicates are never parsed."""
    hashed_values = _pre_deduplicate(messages.select("msg_value")).withColumn(
        "digest", content_digest(col("msg_value"))
    )
    fields = ("application_id", "decision_status", "loan_amount", "submitted_at")
    unique_events = events.decode(
        hashed_values.dropDuplicates(["digest"]), fields
    ).filter(col("application_id").isNotNull())
    runner.append_to_parquet(
        unique_events.select("payload", *fields), checkpoint, output
    )


def track_current_state(messages: DataFrame, checkpoint: str, output: str) -> None:
    """Upsert each application's latest event into a keyed table. An out-of-order event only increments the count."""
    fields = (
        "application_id",
        "customer_id",
        "loan_amount",
        "scoring_score",
        "decision_status",
    )
    summaries = events.parse(messages, (*fields, "documents")).select(
        *fields,
        events.documents_count(col("documents")).alias("documents_count"),
        events.count_documents_with_status(col("documents"), "verified").alias(
            "verified_count"
        ),
        *schemas.LOG_ORDER,
    )
    latest_events = events.get_latest_events(summaries, events_count=count("*")).drop(
        *schemas.LOG_POSITION
    )
    table = KeyedTable(messages.sparkSession, output, ["application_id"])
    runner.upsert_aggregate(
        latest_events.withColumnRenamed("msg_timestamp", "updated_at"),
        checkpoint,
        table,
    )


def count_for_dashboard(messages: DataFrame, checkpoint: str, output: str) -> None:
    """Maintain a keyed table of exact counts for the two loan event charts."""
    risk_fields = ("application_id", "scoring_risk_level")
    deduplicated = _pre_deduplicate(
        events.parse(messages, risk_fields).select(*risk_fields)
    ).dropDuplicates()
    applications = deduplicated.select(
        lit("apps_by_scoring_risk").alias("chart"),
        col("scoring_risk_level").alias("dimension"),
        "application_id",
    )
    documents = events.parse(messages, ("application_id", "documents")).select(
        lit("documents_by_status").alias("chart"),
        explode_outer("documents.status").alias("dimension"),
        "application_id",
    )
    keys = ["chart", "dimension"]
    counts = (
        applications.unionByName(documents)
        .groupBy(*keys)
        .agg(count("application_id").alias("metric"))
    )
    runner.upsert_aggregate(
        counts, checkpoint, KeyedTable(messages.sparkSession, output, keys)
    )


def count_hourly_decisions(messages: DataFrame, checkpoint: str, output: str) -> None:
    """Maintain a keyed table of decision counts and total requested amount by submission hour and region."""
    submissions = events.parse(
        messages, ("region_code", "loan_amount", "decision_status", "submitted_at")
    )
    hour_start = timestamp_seconds(
        times.time_bucket(col("submitted_at"), times.HOUR) * times.HOUR
    )
    keys = ["hour_start", "region_code"]
    counts = (
        submissions.filter(col("submitted_at").isNotNull())
        .withColumn("hour_start", hour_start)
        .groupBy(*keys)
        .agg(
            count("*").alias("events_count"),
            *(
                count_if(col("decision_status") == status).alias(f"{status}_count")
                for status in schemas.DECISIONS
            ),
            F.sum(zeroifnull("loan_amount")).alias("loan_amount_total"),
        )
    )
    runner.upsert_aggregate(
        counts,
        checkpoint,
        KeyedTable(messages.sparkSession, output, keys, "hour_start"),
    )


def _pre_deduplicate(df: DataFrame) -> DataFrame:
    """Drop most exact duplicates map-side, before the shuffle.

    Streaming ``dropDuplicates`` has no partial aggregation and would shuffle every duplicate of a hot key to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
