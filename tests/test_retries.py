"""Tests for Spark tasks that fail after producing their output and are retried, as when an executor is lost."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from lendmill.operators import event_lines, events
from lendmill.plans import catalog, tables
from lendmill.sources import datasets
from lendmill.sources.message_log import StoredLog
from lendmill.streaming import ingest
from tests.compare import assert_rows_equal, assert_results_equal, run_sql

pytestmark = pytest.mark.usefixtures("cluster_paths")


def fail_first_attempt(df):
    """Return the same rows, making each task fail on its first attempt after emitting all of its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost for the test")

    return df.mapInArrow(yield_then_fail, df.schema)


@pytest.mark.parametrize(
    "name", ["call_follow_up_delay", "call_frequency_cap", "calls_upsert_job"]
)
def test_query_is_unaffected_by_retried_scans(spark, awkward_dir, monkeypatch, name):
    original_read = datasets.read_dataset
    monkeypatch.setattr(
        datasets, "read_dataset", lambda *args: fail_first_attempt(original_read(*args))
    )
    assert_results_equal(
        catalog.QUERIES[name](spark, awkward_dir),
        run_sql(catalog.get_reference_sql(name), awkward_dir),
    )


def test_stream_writes_rows_exactly_once_on_task_retry(spark, awkward_dir):
    def flatten_with_failure(messages, checkpoint, output):
        ingest.flatten_events(fail_first_attempt(messages), checkpoint, output)

    result = datasets.read_dataset(
        spark, tables.drain_stream(spark, awkward_dir, flatten_with_failure)
    )
    assert_results_equal(
        result.drop("processed_at"),
        tables.read_flat_rows(spark, awkward_dir).drop("processed_at"),
    )


def test_stored_log_has_no_duplicates_or_offset_gaps_on_task_retry(
    spark, awkward_dir, tmp_path
):
    lines_df = event_lines.filter_publishable(
        event_lines.check(
            tables.read_archive_lines(spark, awkward_dir, "loan_event_lines")
        )
    )
    log = StoredLog(spark, str(tmp_path))

    log.publish(fail_first_attempt(lines_df))

    assert_results_equal(
        log.read().select(events.payload_text().alias("payload")),
        lines_df.select("payload"),
    )
    offset_gaps_df = (
        log.read()
        .groupBy("msg_partition")
        .agg(F.max("msg_offset") + 1 - count_distinct("msg_offset"))
    )
    assert_rows_equal(offset_gaps_df.drop("msg_partition").distinct(), [(0,)])
