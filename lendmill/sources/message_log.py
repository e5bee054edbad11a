"""The message log interface, and an implementation backed by a directory of Parquet segments."""

import json
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    floor,
    from_json,
    lit,
    pmod,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from lendmill import schemas, storage
from lendmill.operators.ordered import with_running_aggregates_by_block
from lendmill.operators.skew import get_block_rows
from lendmill.sources import datasets

DEFAULT_TOPIC = "loan-events"
DEFAULT_BATCH_MESSAGES = 200_000
DEFAULT_SEGMENT_MESSAGES = 100_000

# File streams are rate-limited by bytes, not rows. This is a generous size estimate for one stored message.
_FETCH_BYTES_PER_MESSAGE = 1024

# Offsets by topic and partition. As in Kafka, -2 means the earliest offset and -1 the latest.
Offsets = Mapping[str, Mapping[str, int]]
EARLIEST, LATEST = -2, -1
# A partition's end offset is its last offset plus one, which can overflow a long.
_WIDE_OFFSET = "decimal(20)"

_MESSAGE_WITH_SOURCE_SCHEMA = StructType(
    [*schemas.MESSAGE, schemas.LINE["file_name"], schemas.LINE["line_no"]]
)


class MessageLog(Protocol):
    """A partitioned log whose messages conform to ``schemas.MESSAGE``."""

    topic: str | None

    def read(self) -> DataFrame:
        """Read all messages currently in the log."""

    def stream(
        self,
        checkpoint: str,
        starting_offsets: str | Offsets = "earliest",
        max_messages: int | None = DEFAULT_BATCH_MESSAGES,
    ) -> DataFrame:
        """Stream about ``max_messages`` messages per trigger, skipping any that are no longer available.

        ``runner.for_each_limited_batch`` splits oversized micro-batches. ``starting_offsets`` is ``earliest``,
        ``latest`` or explicit offsets as a mapping or JSON. It applies only to the first run with ``checkpoint``.
        """

    def publish(self, lines_df: DataFrame) -> None:
        """Publish rows with the columns ``file_name``, ``line_no``, ``message_key`` and ``payload``."""


@dataclass(frozen=True)
class StoredLog:
    """A Parquet-backed message log, used to archive a broker topic or as a substitute for the broker.

    Without a ``topic``, reads cover all topics and writes go to ``DEFAULT_TOPIC``. ``archive`` is the path to older,
    read-only segments, which are included in ``read`` and in offset assignment but are not streamed.
    Publishing caches the end offsets in a journal, so all writes to such a log must go through this class.
    """

    spark: SparkSession
    path: str
    topic: str | None = None
    archive: str | None = None
    partitions: int = 8
    segment_messages: int = DEFAULT_SEGMENT_MESSAGES

    def read(self) -> DataFrame:
        """Read all messages currently in the log. The result is empty before the first write."""
        return self.read_with_origins().select(*schemas.MESSAGE.names)

    def read_with_origins(self) -> DataFrame:
        """Read all messages, including the source ``file_name`` and ``line_no`` recorded by ``publish``."""
        paths = [
            path
            for path in (self.archive, self.path)
            if path and storage.exists(self.spark, path)
        ]
        return self._own_topic(
            self.spark.read.schema(_MESSAGE_WITH_SOURCE_SCHEMA).parquet(*paths)
        )

    def stream(
        self,
        checkpoint: str,
        starting_offsets: str | Offsets = "earliest",
        max_messages: int | None = DEFAULT_BATCH_MESSAGES,
    ) -> DataFrame:
        """Stream the segments, oldest first. Each trigger reads whole segments. See ``MessageLog.stream``."""
        if not storage.exists(self.spark, self.path):
            raise FileNotFoundError(f"There is no message log at {self.path}")
        options = (
            {}
            if max_messages is None
            else {"maxBytesPerTrigger": max_messages * _FETCH_BYTES_PER_MESSAGE}
        )
        stream_df = datasets.stream_parquet(
            self.spark, self.path, schemas.MESSAGE, ignoreMissingFiles=True, **options
        )
        messages = self._own_topic(stream_df)
        offsets_path = storage.join_path(checkpoint, "starting-offsets.json")
        if offsets := storage.get_or_create_json(
            self.spark, offsets_path, lambda: self._resolve(starting_offsets)
        ):
            messages = messages.filter(
                coalesce(
                    col("msg_offset") >= lookup_partition_offset(offsets), lit(True)
                )
            )
        return datasets.repartition_if_small(messages, self.path)

    def publish(self, lines_df: DataFrame) -> None:
        """Append lines as messages. Lines with the same key go to the same partition and keep their order."""
        topic = self.topic or DEFAULT_TOPIC
        ends = self.end_offsets()
        df = lines_df.withColumns(
            {
                "topic": lit(topic),
                "msg_partition": pmod(routing_hash(), self.partitions),
            }
        )
        numbered_df = with_running_aggregates_by_block(
            df,
            ["msg_partition"],
            ["file_name", "line_no"],
            {"earlier": (F.sum, lit(1))},
            block=struct(
                "file_name", floor(col("line_no") / get_block_rows(self.spark))
            ),
        )
        base_offset = coalesce(lookup_partition_offset(ends), lit(0))
        messages = numbered_df.withColumns(
            {
                "msg_offset": base_offset.cast("long") + zeroifnull("earlier"),
                "msg_timestamp": current_timestamp(),
                "timestamp_type": lit(0),
                "msg_key": col("message_key").cast("binary"),
                "msg_value": col("payload").cast("binary"),
            }
        )
        base = Counter(ends.get(topic))
        counts = Counter(collect_offsets(df, count("*")).get(topic))
        self._write(messages.select(*_MESSAGE_WITH_SOURCE_SCHEMA.names))
        self._note_ends(
            {
                **ends,
                topic: {
                    part_id: base[part_id] + counts[part_id]
                    for part_id in {*base, *counts}
                },
            }
        )

    def append(self, messages: DataFrame) -> None:
        """Append messages that already have offsets. Segment order is not guaranteed."""
        self._write(messages.select(*schemas.MESSAGE.names))

    def end_offsets(self) -> Offsets:
        """Return the next offset for each partition, scanning the log only if no end offsets are cached."""
        cached = json.loads(self._notes().latest()[1] or "null")
        return (
            collect_offsets(replace(self, topic=None).read(), _end_offset())
            if cached is None
            else cached
        )

    def _write(self, messages: DataFrame) -> None:
        # Invalidate the cached end offsets first, so a failure mid-write does not leave stale ones for the next job.
        if self._notes().latest()[0]:
            self._note_ends(None)
        messages.write.mode("append").option(
            "maxRecordsPerFile", self.segment_messages
        ).parquet(self.path)

    def _notes(self) -> storage.Journal:
        return storage.Journal(self.spark, storage.join_path(self.path, "_ends"))

    def _note_ends(self, end_offsets: Offsets | None) -> None:
        journal = self._notes()
        journal.add(journal.latest()[0] + 1, json.dumps(end_offsets))

    def _own_topic(self, messages: DataFrame) -> DataFrame:
        return (
            messages
            if self.topic is None
            else messages.filter(col("topic") == self.topic)
        )

    def _resolve(self, offsets: str | Offsets) -> Offsets:
        if offsets == "earliest":
            return {}
        if offsets == "latest":
            return self.end_offsets()
        offsets = json.loads(offsets) if isinstance(offsets, str) else offsets
        end_offsets = (
            self.end_offsets()
            if any(LATEST in starts.values() for starts in offsets.values())
            else {}
        )
        return {
            topic: {
                str(part_id): (
                    end_offsets.get(topic, {}).get(str(part_id), 0)
                    if start == LATEST
                    else start
                )
                for part_id, start in starts.items()
                if start != EARLIEST
            }
            for topic, starts in offsets.items()
        }


def routing_hash() -> Column:
    """Hash the message key for partitioning, falling back to file name and line number to spread null keys."""
    return when(col("message_key").isNull(), F.hash("file_name", "line_no")).otherwise(
        F.hash("message_key")
    )


def collect_offsets(messages: DataFrame, offset_agg: Column) -> Offsets:
    """Evaluate ``offset_agg`` for each topic partition and collect the results."""
    offsets: dict[str, dict[str, int]] = {}
    for topic, part_id, offset in (
        messages.groupBy(*schemas.LOG_PARTITION).agg(offset_agg).collect()
    ):
        offsets.setdefault(topic, {})[str(part_id)] = int(offset)
    return offsets


def offsets_for_timestamp(messages: DataFrame, timestamp: Column) -> Offsets:
    """Return each partition's earliest offset at or after ``timestamp``, or its end offset if there is none."""
    first_offset = F.min(when(col("msg_timestamp") >= timestamp, col("msg_offset")))
    return collect_offsets(messages, coalesce(first_offset, _end_offset()))


def lookup_partition_offset(offsets: Offsets) -> Column:
    """Look up the offset for a message's topic partition, returning null if there is none."""
    offset_map = from_json(
        lit(json.dumps(offsets)), f"map<string, map<string, {_WIDE_OFFSET}>>"
    )
    return offset_map[col("topic")][col("msg_partition").cast("string")]


def _end_offset() -> Column:
    return F.max("msg_offset").cast(_WIDE_OFFSET) + 1
