"""Message log backed by a Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath."""

import json
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendmill import schemas, storage
from lendmill.operators.slices import SliceSpec
from lendmill.scratch import materialize, short_lived
from lendmill.sources.login import Login
from lendmill.sources.message_log import DEFAULT_BATCH_MESSAGES, Offsets, routing_hash

# Broker authentication, and producer batching and retry settings.
_LOGIN_MODULE = "org.apache.kafka.common.security.scram.ScramLoginModule"
_SECURITY_OPTIONS = {
    "kafka.security.protocol": "SASL_SSL",
    "kafka.sasl.mechanism": "SCRAM-SHA-512",
}
_PRODUCER_OPTIONS = {
    "kafka.linger.ms": "50",
    "kafka.batch.size": "32768",
    "kafka.retries": "5",
}

_MESSAGE_COLUMNS = {
    "key": "msg_key",
    "value": "msg_value",
    "partition": "msg_partition",
    "offset": "msg_offset",
    "timestamp": "msg_timestamp",
    "timestampType": "timestamp_type",
}


@dataclass(frozen=True)
class KafkaLog:
    """``MessageLog`` implementation for a single topic on a secured Kafka broker.

    ``ca_file`` is the CA certificate in PEM format, for brokers with a privately signed certificate.
    ``keep_order`` preserves file order within each key, which determines an application's latest event.
    Lines are then published in batches of at most ``wave_lines``, and within a batch a single task sends all
    lines for a key. Otherwise, all tasks publish concurrently. ``connector`` is the Spark data source name.
    """

    spark: SparkSession
    servers: str
    topic: str
    login: Login
    ca_file: str | None = None
    keep_order: bool = True
    connector: str = "kafka"
    wave_lines: int = 2_000_000

    def read(self) -> DataFrame:
        """Read all messages still retained by the broker."""
        return from_kafka_records(
            self.spark.read.format(self.connector)
            .options(**self.consumer_options())
            .load()
        )

    def stream(
        self,
        checkpoint: str,
        starting_offsets: str | Offsets = "earliest",
        max_messages: int | None = DEFAULT_BATCH_MESSAGES,
    ) -> DataFrame:
        """Subscribe to the topic. The connector itself records the starting offsets in the checkpoint."""
        options = self.consumer_options(starting_offsets, max_messages)
        return from_kafka_records(
            self.spark.readStream.format(self.connector).options(**options).load()
        )

    def publish(self, lines_df: DataFrame) -> None:
        """Publish lines from all executors in parallel. Delivery is at-least-once: a retried task resends its lines."""
        if not self.keep_order or lines_df.count() <= self.wave_lines:
            self._send(lines_df)
            return
        slice_spec = SliceSpec(("file_name",), "line_no", self.wave_lines)
        with short_lived(self.spark):
            for batch_df in slice_spec.cut(
                lines_df, materialize(slice_spec.plan(lines_df), "waves")
            ):
                self._send(batch_df)

    def consumer_options(
        self,
        starting_offsets: str | Offsets = "earliest",
        max_messages: int | None = None,
    ) -> dict[str, str]:
        """Return the connector options for reading."""
        offsets_value = (
            starting_offsets
            if isinstance(starting_offsets, str)
            else json.dumps(starting_offsets)
        )
        rate_limit_options = (
            {} if max_messages is None else {"maxOffsetsPerTrigger": str(max_messages)}
        )
        return {
            **self._connection_options(),
            **rate_limit_options,
            "subscribe": self.topic,
            "startingOffsets": offsets_value,
            "failOnDataLoss": "false",
            # Split large Kafka partitions into offset ranges so that multiple tasks can read them.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }

    def producer_options(self) -> dict[str, str]:
        """Return the connector options for writing."""
        return {**self._connection_options(), **_PRODUCER_OPTIONS, "topic": self.topic}

    def _send(self, lines_df: DataFrame) -> None:
        writer = (
            to_kafka_records(lines_df, self.keep_order)
            .write.format(self.connector)
            .mode("append")
        )
        writer.options(**self.producer_options()).save()

    def _connection_options(self) -> dict[str, str]:
        credentials = f"username={_quote_jaas_value(self.login.username)} password={_quote_jaas_value(self.login.password)}"
        options = {
            **_SECURITY_OPTIONS,
            "kafka.bootstrap.servers": self.servers,
            "kafka.sasl.jaas.config": f"{_LOGIN_MODULE} required {credentials};",
        }
        if self.ca_file:
            if not storage.exists(self.spark, self.ca_file):
                raise FileNotFoundError(f"The CA file {self.ca_file} does not exist")
            # Inline the certificates in the options so that executors do not need a copy of the file.
            options["kafka.ssl.truststore.type"] = "PEM"
            options["kafka.ssl.truststore.certificates"] = storage.read_text(
                self.spark, self.ca_file
            )
        return options


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Rename the Kafka connector's columns to match ``schemas.MESSAGE``."""
    return records_df.withColumnsRenamed(_MESSAGE_COLUMNS).select(
        *schemas.MESSAGE.names
    )


def to_kafka_records(lines_df: DataFrame, keep_order: bool) -> DataFrame:
    """Convert the lines passed to ``MessageLog.publish`` to the connector's ``key`` and ``value`` columns."""
    if keep_order:
        lines_df = lines_df.repartition(routing_hash()).sortWithinPartitions(
            "file_name", "line_no"
        )
    return lines_df.select(
        col("message_key").alias("key"), col("payload").alias("value")
    )


def _quote_jaas_value(value: str) -> str:
    return '"' + re.sub(r'[\\"]', r"\\\g<0>", value) + '"'
