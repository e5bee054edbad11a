"""A file-backed Spark data source that mimics the Kafka connector's schema and options.

``kafka.bootstrap.servers`` sets the storage directory. Each topic has one partition, and the credentials are fake.
"""

import json
import time
from datetime import UTC, datetime
from pathlib import Path
from uuid import uuid4

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

USERNAME, PASSWORD = "loader", "made-up"
_RECORD = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


class FakeBroker(DataSource):
    @classmethod
    def name(cls):
        return "fake_broker"

    def schema(self):
        return _RECORD

    def reader(self, schema):
        return _BatchConsumer(self._topic("subscribe"))

    def streamReader(self, schema):
        return _StreamConsumer(self._topic("subscribe"))

    def writer(self, schema, overwrite):
        return _Producer(self._topic("topic"))

    def _topic(self, option_name):
        if (
            f'username="{USERNAME}" password="{PASSWORD}"'
            not in self.options["kafka.sasl.jaas.config"]
        ):
            raise PermissionError("The broker refused the login")
        return Path(self.options["kafka.bootstrap.servers"], self.options[option_name])


def _read_records(topic):
    messages = [
        message
        for path in sorted(topic.glob("*"))
        for message in json.loads(path.read_text())
    ]
    return [
        (
            key and key.encode(),
            value.encode(),
            topic.name,
            0,
            offset,
            datetime.fromtimestamp(offset, UTC),
            0,
        )
        for offset, (key, value) in enumerate(messages)
    ]


class _Producer(DataSourceWriter):
    def __init__(self, topic):
        self.topic = topic

    def write(self, iterator):
        self.topic.mkdir(parents=True, exist_ok=True)
        messages = [(record.key, record.value) for record in iterator]
        (self.topic / f"{time.time_ns()}-{uuid4().hex}").write_text(
            json.dumps(messages)
        )
        return WriterCommitMessage()


class _BatchConsumer(DataSourceReader):
    def __init__(self, topic):
        self.topic = topic

    def read(self, partition):
        return iter(_read_records(self.topic))


class _StreamConsumer(DataSourceStreamReader):
    def __init__(self, topic):
        self.topic = topic

    def initialOffset(self):
        return {"offset": 0}

    def latestOffset(self):
        return {"offset": len(_read_records(self.topic))}

    def partitions(self, start, end):
        return [InputPartition(slice(start["offset"], end["offset"]))]

    def read(self, partition):
        return iter(_read_records(self.topic)[partition.value])
