"""Run streaming queries until all available data is processed, with exactly-once output across restarts."""

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from lendmill import schemas, storage
from lendmill.operators.slices import SliceSpec, rows_per_slice, count_slices
from lendmill.scratch import cached, short_lived
from lendmill.session import is_local_mode, with_defaults
from lendmill.sources import datasets
from lendmill.sources.keyed_table import KeyedTable

# Late events are always accepted, so state is never evicted and must be stored on disk rather than on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_log = logging.getLogger(__name__)


def append_to_parquet(rows: DataFrame, checkpoint: str, output: str) -> None:
    """Append a stream to a Parquet directory. The sink's commit log hides files from uncommitted batches."""
    writer = rows.writeStream.format("parquet").option("path", output)
    _run_until_caught_up(rows.sparkSession, writer, checkpoint, output)


def upsert_aggregate(aggregate: DataFrame, checkpoint: str, table: KeyedTable) -> None:
    """Keep a table in sync with a streaming aggregate by upserting only the groups changed in each batch."""

    def upsert_batch(changed_groups: DataFrame, batch_no: int) -> None:
        if table.holds_batch(batch_no):
            # The table is up to date, but the batch must still run for the stream's state to advance.
            changed_groups.write.format("noop").mode("append").save()
        else:
            table.upsert(changed_groups, batch_no)

    for_each_batch(
        aggregate, checkpoint, table.path, upsert_batch, output_mode="update"
    )


def for_each_batch(
    rows: DataFrame,
    checkpoint: str,
    output: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` with each micro-batch and its number. The callback must be idempotent."""

    def run_batch(batch: DataFrame, batch_no: int) -> None:
        with short_lived(batch.sparkSession):
            process_batch(batch, batch_no)

    _run_until_caught_up(
        rows.sparkSession,
        rows.writeStream.outputMode(output_mode).foreachBatch(run_batch),
        checkpoint,
        output,
    )


def for_each_limited_batch(
    messages: DataFrame,
    checkpoint: str,
    output: str,
    process_batch: Callable[[DataFrame, int], None],
    max_messages: int | None,
    max_batches: int | None = None,
) -> None:
    """Like ``for_each_batch``, but limit each batch to ``max_messages``, regardless of the source's micro-batch size.

    Larger micro-batches are split by offset range and processed sequentially. The ranges are persisted in the
    checkpoint, so a restart replays the same batches with the same numbers, even if the limit has changed.
    If ``max_batches`` is set, the limit is raised for any micro-batch that would otherwise split into more batches.
    """
    spark = messages.sparkSession
    splits_dir = storage.join_path(checkpoint, "cuts")

    def build_slice_spec(batch_size: int) -> SliceSpec:
        return SliceSpec(
            schemas.LOG_PARTITION, "msg_offset", batch_size, clock="msg_timestamp"
        )

    def plan_split(micro_batch: DataFrame, micro_batch_no: int) -> dict:
        previous_path = storage.join_path(splits_dir, f"{micro_batch_no - 1}.json")
        first_batch_no = (
            storage.read_json(spark, previous_path)["end"]
            if storage.exists(spark, previous_path)
            else micro_batch_no
        )
        if max_messages is None or (row_count := micro_batch.count()) <= max_messages:
            return {"first": first_batch_no, "end": first_batch_no + 1, "cap": None}
        batch_size = (
            max(max_messages, rows_per_slice(row_count, max_batches))
            if max_batches
            else max_messages
        )
        plan = datasets.write_parquet(
            build_slice_spec(batch_size).plan(micro_batch),
            splits_dir,
            str(micro_batch_no),
        )
        return {
            "first": first_batch_no,
            "end": first_batch_no + count_slices(plan),
            "cap": batch_size,
        }

    def split_and_process(micro_batch: DataFrame, micro_batch_no: int) -> None:
        with cached(micro_batch):
            split = storage.get_or_create_json(
                spark,
                storage.join_path(splits_dir, f"{micro_batch_no}.json"),
                lambda: plan_split(micro_batch, micro_batch_no),
            )
            batches = [micro_batch]
            if split["cap"]:
                batches = build_slice_spec(split["cap"]).cut(
                    micro_batch,
                    spark.read.parquet(
                        storage.join_path(splits_dir, str(micro_batch_no))
                    ),
                )
            for batch_no, batch in enumerate(batches, split["first"]):
                with short_lived(spark):
                    process_batch(batch, batch_no)

    for_each_batch(messages, checkpoint, output, split_and_process)


def write_batch(rows: DataFrame, dataset: str, batch_no: int) -> None:
    """Write a batch to the dataset's ``batch_no`` partition, unless that partition is already complete."""
    if not holds_batch(rows.sparkSession, dataset, batch_no):
        datasets.write_parquet(rows, dataset, f"{datasets.BATCH}={batch_no}")


def holds_batch(spark: SparkSession, dataset: str, batch_no: int) -> bool:
    """Return whether ``write_batch`` has committed this batch."""
    return storage.exists(
        spark,
        storage.join_path(datasets.get_batch_folder(dataset, batch_no), "_SUCCESS"),
    )


def read_batches(spark: SparkSession, dataset: str, schema: StructType) -> DataFrame:
    """Read the ``schema`` columns and ``batch_no`` from all ``write_batch`` output; empty if nothing is written yet."""
    paths = [dataset] if storage.exists(spark, dataset) else []
    return spark.read.schema(
        StructType(list(schema)).add(datasets.BATCH, "long")
    ).parquet(*paths)


def _run_until_caught_up(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, output: str
) -> None:
    _validate_checkpoint_and_output(spark, checkpoint, output)
    start_time = time.monotonic()
    # A streaming query copies the session config at startup, so the defaults only need to apply until then.
    with with_defaults(spark, _stream_defaults(spark)):
        query = (
            writer.option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    for progress in query.recentProgress:
        _log.info(
            "Batch %d read %d rows in %d ms",
            progress.batchId,
            progress.numInputRows,
            progress.batchDuration,
        )
    _log.info(
        "The stream into %s has caught up after %.1f seconds",
        output,
        time.monotonic() - start_time,
    )


def _stream_defaults(spark: SparkSession) -> dict[str, str]:
    """Return streaming defaults. Each shuffle partition has its own state store, so Spark's 200 is too many locally."""
    if not is_local_mode(spark):
        return _STATE_DEFAULTS
    return {
        **_STATE_DEFAULTS,
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }


def _validate_checkpoint_and_output(
    spark: SparkSession, checkpoint: str, output: str
) -> None:
    """Check that checkpoint and output are consistent. They share batch numbers, so losing one silently drops rows."""
    storage.require_disjoint_paths(spark, checkpoint, output)
    has_output = storage.has_content(spark, output)
    if has_output and not storage.exists(
        spark, storage.join_path(checkpoint, "metadata")
    ):
        raise FileExistsError(
            f"{output} holds data, but its checkpoint {checkpoint} is missing"
        )
    if not has_output and storage.has_content(
        spark, storage.join_path(checkpoint, "commits")
    ):
        raise FileNotFoundError(
            f"{checkpoint} has finished batches, but its output {output} is missing"
        )
