"""Streaming results across multiple deliveries, restarts and failures match a single batch run over all messages."""

import os
from collections import Counter
from functools import partial
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lendmill import schemas, storage
from lendmill.functions import times
from lendmill.jobs import events as jobs
from lendmill.operators.events import AddedField
from lendmill.plans import streams, tables
from lendmill.sources import datasets
from lendmill.sources.flat_table import Layout
from lendmill.sources.keyed_table import KeyedTable
from lendmill.sources.message_log import StoredLog, offsets_for_timestamp
from lendmill.streaming import ingest, patterns, runner, state
from tests import samples
from tests.compare import (
    assert_rows_equal,
    assert_results_equal,
    to_sorted_rows,
    run_sql,
)
from tests.samples import DAY, HOUR, timestamp_at, event, iso_timestamp, message
from tests.stops import stopped

NUM_DELIVERIES = 3
BACKLOG_GAP = 400_000


class StreamHarness:
    """Manage a stream's message log, checkpoint and output under one directory."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir
        self.deliveries = 0
        self.log = StoredLog(spark, str(base_dir / "log"))
        self.checkpoint = str(base_dir / "checkpoint")
        self.output = str(base_dir / "output")

    def land(self, table, subdir="log"):
        self.deliveries += 1
        (self.folder / subdir).mkdir(exist_ok=True)
        pq.write_table(table, self.folder / subdir / f"part-{self.deliveries}.parquet")

    def send(self, *messages):
        self.land(samples.table(messages, schemas.MESSAGE))

    def send_backlog(self, *payloads, sent=(0, 0, 0)):
        """Send three events separated by enough empty messages to span five batches of the default size."""
        offsets = pa.array(
            [offset for offset in range(2 * BACKLOG_GAP) if offset % BACKLOG_GAP]
        )
        empty_messages = samples.table([message(0, None)], schemas.MESSAGE).take(
            pa.repeat(0, len(offsets))
        )
        self.land(
            empty_messages.drop_columns("msg_offset").append_column(
                "msg_offset", offsets
            )
        )
        self.send(*map(message, range(0, 3 * BACKLOG_GAP, BACKLOG_GAP), payloads, sent))

    def batches(self):
        results_table = KeyedTable(
            self.spark, storage.join_path(self.output, patterns.RESULTS)
        )
        return next(
            batch_no for batch_no in count() if not results_table.holds_batch(batch_no)
        )

    def drain(self, stream, *start_args):
        stream(
            self.log.stream(self.checkpoint, *start_args), self.checkpoint, self.output
        )

    def stored(self, *path_parts):
        return datasets.read_dataset(
            self.spark, storage.join_path(self.output, *path_parts)
        ).drop("batch_no")


@pytest.fixture
def run(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def get_delivery_rows(data_dir, table_name, delivery_no):
    """Return one delivery's slice of a table. The split is random in time, so later slices are mostly late data."""
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return table.take(list(range(delivery_no, table.num_rows, NUM_DELIVERIES)))


def run_stream_with_interruption(run, data_dir, stream, interruption):
    """Restart the stream after each delivery, optionally interrupting the second run before its checkpoint commits."""
    for delivery_no in range(NUM_DELIVERIES):
        run.land(get_delivery_rows(data_dir, "loan_messages", delivery_no))
        run.land(get_delivery_rows(data_dir, "calls", delivery_no), "calls")
        if delivery_no == 1 and interruption:
            with interruption:
                run.drain(stream)
        else:
            run.drain(stream)


@pytest.mark.parametrize(
    ("stream", "sql"),
    [
        (state.track_current_state, streams.STREAM_CURRENT_STATE_SQL),
        (state.count_for_dashboard, streams.STREAM_DASHBOARD_COUNTS_SQL),
        (state.count_hourly_decisions, streams.STREAM_HOURLY_DECISIONS_SQL),
    ],
    ids=["current state", "dashboard", "hourly"],
)
def test_batch_replay_is_idempotent(run, awkward_dir, stream, sql):
    run_stream_with_interruption(
        run, awkward_dir, stream, stopped(KeyedTable, "upsert", after=True)
    )
    assert_results_equal(run.stored(), run_sql(sql, awkward_dir))


def test_deduplicates_across_restarts(run, awkward_dir):
    run_stream_with_interruption(run, awkward_dir, state.drop_replays, None)
    assert_results_equal(
        run.stored(), run_sql(streams.STREAM_DROP_REPLAYS_SQL, awkward_dir)
    )


def test_routes_each_message_to_either_flat_or_dead_letter_table(run, awkward_dir):
    run_stream_with_interruption(
        run,
        awkward_dir,
        ingest.route_dead_letters,
        stopped(runner, "write_batch", at_call=2),
    )
    dead_letters_df = run.stored(ingest.DEAD_LETTERS)
    flat_df = run.stored(ingest.FLAT)
    assert_results_equal(
        dead_letters_df, run_sql(streams.STREAM_DEAD_LETTERS_SQL, awkward_dir)
    )
    valid_sql = f"SELECT * FROM ({streams.FLAT_ROWS_PER_MESSAGE_SQL}) ANTI JOIN ({streams.STREAM_DEAD_LETTERS_SQL})"
    expected = run_sql(
        f"{valid_sql} USING (topic, msg_partition, msg_offset)", awkward_dir
    )
    assert_rows_equal(
        flat_df.groupBy("kafka_topic", "kafka_partition", "kafka_offset").count(),
        to_sorted_rows(expected),
    )


def test_enrichment_recovers_from_interruption(spark, run, awkward_dir):
    def enrich(messages_df, checkpoint, output):
        ingest.enrich_with_history(
            messages_df, tables.applications(spark, awkward_dir), checkpoint, output
        )

    run_stream_with_interruption(
        run, awkward_dir, enrich, stopped(runner, "write_batch", after=True)
    )
    assert_results_equal(
        run.stored(), run_sql(streams.STREAM_ENRICH_HISTORY_SQL, awkward_dir)
    )


def test_bursts_are_independent_of_batch_boundaries(run, awkward_dir):
    run_stream_with_interruption(
        run, awkward_dir, patterns.track_bursts, stopped(KeyedTable, "upsert")
    )
    expected = run_sql(streams.STREAM_APPLICATION_BURSTS_SQL, awkward_dir)
    assert_results_equal(
        patterns.filter_reportable_bursts(run.stored(patterns.RESULTS)), expected
    )


def test_alerts_are_independent_of_batch_boundaries(run, awkward_dir):
    run_stream_with_interruption(
        run,
        awkward_dir,
        patterns.track_review_timeouts,
        stopped(KeyedTable, "upsert", after=True),
    )
    assert_results_equal(
        run.stored(patterns.RESULTS),
        run_sql(streams.STREAM_REVIEW_TIMEOUTS_SQL, awkward_dir),
    )


def test_conversions_are_independent_of_arrival_order(spark, run, awkward_dir):
    def track_conversions(messages_df, checkpoint, output):
        calls_df = datasets.stream_parquet(
            spark, str(run.folder / "calls"), schemas.CALL
        )
        patterns.track_conversions(calls_df, messages_df, checkpoint, output)

    run_stream_with_interruption(
        run, awkward_dir, track_conversions, stopped(KeyedTable, "upsert")
    )
    assert_results_equal(
        run.stored(patterns.RESULTS),
        run_sql(streams.STREAM_CALL_CONVERSIONS_SQL, awkward_dir),
    )


def test_late_event_merges_two_bursts(run):
    run.send(
        message(0, event("a", submitted_at=iso_timestamp(0))),
        message(1, event("b", submitted_at=iso_timestamp(HOUR))),
    )
    run.drain(patterns.track_bursts)
    assert patterns.filter_reportable_bursts(run.stored(patterns.RESULTS)).isEmpty()
    run.send(message(2, event("a", submitted_at=iso_timestamp(HOUR // 2))))
    run.drain(patterns.track_bursts)
    assert_rows_equal(
        run.stored(patterns.RESULTS),
        [("cust_1", timestamp_at(0), timestamp_at(HOUR), 2, 1000)],
    )


def test_any_message_advances_stream_time_and_on_time_decision_retracts_alert(run):
    deadline = 72 * HOUR
    steps = [
        (
            [
                message(0, event(decision_status="manual_review")),
                message(1, None, sent=deadline),
            ],
            [],
        ),
        (
            [message(2, None, sent=deadline + 0.001)],
            [("loan_1", timestamp_at(0), timestamp_at(deadline), None)],
        ),
        ([message(3, event(), sent=deadline)], []),
    ]
    for messages, expected_alerts in steps:
        run.send(*messages)
        run.drain(patterns.track_review_timeouts)
        assert_rows_equal(run.stored(patterns.RESULTS), expected_alerts)


def test_starting_offsets_apply_to_the_first_run_only(run):
    run.send(
        *(
            message(offset, event(), partition=partition)
            for offset in range(3)
            for partition in range(3)
        )
    )
    run.drain(ingest.flatten_events, '{"loans": {"0": 2, "1": -1, "2": -2}}')
    run.send(message(3, event(), partition=0), message(3, event(), partition=1))
    run.drain(ingest.flatten_events, "latest")
    expected = [(0, 2), (0, 3), (1, 3), (2, 0), (2, 1), (2, 2)]
    assert_rows_equal(run.stored().select("kafka_partition", "kafka_offset"), expected)


def test_replay_skips_partition_ending_before_start_time_even_at_max_offset(run):
    run.send(
        message(2**63 - 1, event()), message(2**63 - 1, event(), sent=DAY, partition=1)
    )
    run.drain(
        ingest.flatten_events,
        offsets_for_timestamp(
            run.log.read(), times.utc_midnight(timestamp_at(DAY).date())
        ),
    )
    assert_rows_equal(run.stored().select("kafka_partition"), [(1,)])


def test_archive_can_be_replayed_as_message_log(spark, run, tmp_path):
    run.send(
        message(0, event("a")), message(1, None), message(0, event("b"), topic="other")
    )
    run.drain(ingest.archive_messages)
    # Simulate a failed batch by leaving an orphan file that is not in the archive's commit log.
    run.land(
        samples.table([message(9, event("uncommitted"))], schemas.MESSAGE), "output"
    )
    jobs.flatten(
        StoredLog(spark, run.output, "loans"),
        str(tmp_path / "replay"),
        str(tmp_path / "flat"),
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "flat")).select("application_id"), [("a",)]
    )


def test_rejects_output_without_checkpoint_and_checkpoint_without_output(run, tmp_path):
    run.send(message(0, event()))
    jobs.flatten(run.log, run.checkpoint, run.output)
    with pytest.raises(FileExistsError, match="checkpoint"):
        jobs.flatten(run.log, str(tmp_path / "new checkpoint"), run.output)
    with pytest.raises(FileNotFoundError, match="output"):
        jobs.flatten(run.log, run.checkpoint, str(tmp_path / "new output"))


def test_batches_respect_rate_limit_and_offset_order(spark, awkward_dir):
    report_df = streams.stream_rate_limit(spark, awkward_dir).select(
        *schemas.LOG_POSITION, "batch_no"
    )
    rows = sorted(to_sorted_rows(report_df))
    batch_sizes = Counter(batch_no for *_, batch_no in rows)
    assert len(batch_sizes) >= 4 and max(batch_sizes.values()) <= -(-len(rows) // 4)
    assert all(
        prev[3] <= curr[3] for prev, curr in zip(rows, rows[1:]) if prev[:2] == curr[:2]
    )


def test_large_file_is_committed_exactly_once_in_rate_limited_batches_across_restart(
    spark, run
):
    run.send(
        *(
            message(7 * i - 50, event(), sent=i % 11, partition=i % 2)
            for i in reversed(range(600))
        )
    )
    with stopped(runner, "write_batch", at_call=3):
        jobs.flatten(run.log, run.checkpoint, run.output, max_messages=100)
    committed_rows = to_sorted_rows(run.stored())
    assert 100 < len(committed_rows) <= 200

    jobs.flatten(run.log, run.checkpoint, run.output, max_messages=250)

    assert set(committed_rows) < set(to_sorted_rows(run.stored()))
    rows = sorted(
        to_sorted_rows(
            spark.read.parquet(run.output).select(
                "kafka_partition", "kafka_offset", "batch_no"
            )
        )
    )
    batch_sizes = Counter(batch_no for *_, batch_no in rows)
    assert (
        len({row[:2] for row in rows}) == len(rows) == 600
        and len(batch_sizes) >= 6
        and max(batch_sizes.values()) <= 100
    )
    assert all(
        prev[2] <= curr[2] for prev, curr in zip(rows, rows[1:]) if prev[0] == curr[0]
    )


@pytest.mark.parametrize("name", ["bursts", "review_timeouts", "conversions"])
def test_files_scanned_per_batch_do_not_grow_with_history(
    spark, run, monkeypatch, name
):
    seconds = [i * 28 * DAY for i in range(5)]
    payloads = (
        event(
            f"loan_{second}",
            submitted_at=iso_timestamp(second),
            decision_status="manual_review",
        )
        for second in seconds
    )
    run.send(*map(message, range(5), payloads, seconds))
    calls = (
        samples.call(f"call_{second}", call_time=samples.csv_timestamp(second))
        for second in seconds
    )
    run.land(samples.table(calls, schemas.CALL), "calls")
    stream = partial(getattr(patterns, f"track_{name}"), max_messages=1)
    if name == "conversions":
        calls_df = datasets.stream_parquet(
            spark, str(run.folder / "calls"), schemas.CALL
        )
        stream = partial(stream, calls_df, max_messages=2)
    file_counts = Counter()
    original_scan = KeyedTable._scan

    def scan_and_count_files(table, version, predicate):
        df = original_scan(table, version, predicate)
        file_counts[table.path, version.batch_no + 1] += len(df.inputFiles())
        return df

    monkeypatch.setattr(KeyedTable, "_scan", scan_and_count_files)
    run.drain(stream)

    files_per_batch = [
        sum(n for (_, batch_no), n in file_counts.items() if batch_no == i)
        for i in range(5)
    ]
    assert max(files_per_batch[3:]) <= files_per_batch[2] + 1 and {
        batch_no for _, batch_no in file_counts
    } == {1, 2, 3, 4}
    assert run.stored(patterns.RESULTS).count() == (
        4 if name == "review_timeouts" else 5
    )


def test_conversions_process_large_backlog_in_three_batches_and_write_each_state_row_once(
    spark, run
):
    run.send_backlog(
        *(
            event(app_id, submitted_at=iso_timestamp(second))
            for app_id, second in zip("abc", (9, 5, 7))
        )
    )
    run.land(
        samples.table(
            [samples.call("call_1", call_time=samples.csv_timestamp(0))], schemas.CALL
        ),
        "calls",
    )
    calls_df = datasets.stream_parquet(spark, str(run.folder / "calls"), schemas.CALL)
    run.drain(partial(patterns.track_conversions, calls_df))
    assert_rows_equal(
        run.stored(patterns.RESULTS).select("call_id", "application_id"),
        [("call_1", "b")],
    )
    assert run.batches() == 3
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in Path(run.output, patterns.BY_TIME).rglob("*.parquet")
        )
        == 4
    )


def test_bursts_process_large_backlog_in_three_batches(run):
    run.send_backlog(
        *(
            event(app_id, submitted_at=iso_timestamp(second))
            for app_id, second in zip("abc", (0, HOUR, HOUR // 2))
        )
    )
    run.drain(patterns.track_bursts)
    assert_rows_equal(
        run.stored(patterns.RESULTS),
        [("cust_1", timestamp_at(0), timestamp_at(HOUR), 3, 1000)],
    )
    assert run.batches() == 3


def test_alerts_process_large_backlog_in_three_batches(run):
    review_events = (event(app_id, decision_status="manual_review") for app_id in "ab")
    run.send_backlog(*review_events, event("a"), sent=(0, 2 * DAY, 4 * DAY))
    run.drain(patterns.track_review_timeouts)
    assert_rows_equal(
        run.stored(patterns.RESULTS),
        [("a", timestamp_at(0), timestamp_at(3 * DAY), timestamp_at(4 * DAY))],
    )
    assert run.batches() == 3


def test_schema_upgrade_backfills_existing_rows_atomically(spark, run):
    fields = [
        AddedField("currency", "loan.currency", "string"),
        AddedField("version", "version", "int"),
    ]
    payloads = [
        event(loan={"amount": 5, "currency": "EUR"}),
        event(version="two"),
        event(version=2),
        event(version=3),
    ]
    run.send(*map(message, range(3), payloads))
    with stopped(runner, "write_batch", at_call=2):
        jobs.flatten(run.log, run.checkpoint, run.output, max_messages=2)
    before_upgrade = run.stored().toArrow()
    run.send(message(3, payloads[3]))

    with stopped(Layout, "adopt"):
        jobs.upgrade(spark, run.log, run.checkpoint, run.output, fields)
    assert_results_equal(run.stored(), before_upgrade)
    for _ in range(2):
        upgraded_df = jobs.upgrade(spark, run.log, run.checkpoint, run.output, fields)

    assert_results_equal(
        upgraded_df.filter("kafka_offset < 2").select(before_upgrade.column_names),
        before_upgrade,
    )
    expected = [
        (0, "EUR", None, True),
        (1, None, None, False),
        (2, None, 2, False),
        (3, None, 3, False),
    ]
    assert_rows_equal(
        upgraded_df.select("kafka_offset", "currency", "version", ingest.BACKFILLED),
        expected,
    )
    with pytest.raises(ValueError, match="repeat a name"):
        jobs.upgrade(
            spark,
            run.log,
            run.checkpoint,
            run.output,
            [AddedField("Region_Code", "region", "string")],
        )


def test_only_message_log_ignores_missing_files(spark, run):
    def stream_calls():
        calls_df = datasets.stream_parquet(
            spark, str(run.folder / "calls"), schemas.CALL
        )
        runner.for_each_batch(
            calls_df,
            str(run.folder / "other"),
            str(run.folder / "out"),
            delete_file_before_read,
        )

    def delete_file_before_read(batch_df, batch_no):
        file_to_delete.unlink()
        batch_df.count()

    run.send(message(0, event()))
    file_to_delete = run.folder / "log" / "part-1.parquet"
    runner.for_each_batch(
        run.log.stream(run.checkpoint),
        run.checkpoint,
        run.output,
        delete_file_before_read,
    )
    run.land(samples.table([samples.call()], schemas.CALL), "calls")
    file_to_delete = run.folder / "calls" / "part-2.parquet"
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        stream_calls()


def test_landed_files_are_ingested_once_regardless_of_modification_time(spark, run):
    def ingest_files():
        ingest.ingest_application_files(
            spark, str(run.folder / "in"), run.checkpoint, run.output, max_files=1
        )

    for app_id in "ab":
        samples.write_csv(
            run.folder / "in" / f"{app_id}.csv", samples.application(app_id)
        )
    ingest_files()
    samples.write_csv(run.folder / "draft" / "c.csv", samples.application("c"))
    os.utime(run.folder / "draft" / "c.csv", (1, 1))
    (run.folder / "draft" / "c.csv").rename(run.folder / "in" / "c.csv")
    ingest_files()
    assert_rows_equal(
        run.stored().select("application_id", "is_approved"),
        [("a", 1), ("b", 1), ("c", 1)],
    )


def test_local_mode_defaults_to_one_state_store_per_core(spark, tmp_path):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    run = StreamHarness(session, tmp_path)
    run.send(message(0, event()))

    run.drain(state.count_hourly_decisions)

    state_store_dirs = list(Path(run.checkpoint, "state", "0").glob("[0-9]*"))
    assert len(state_store_dirs) == spark.sparkContext.defaultParallelism
    assert session.conf.get("spark.sql.shuffle.partitions", None) is None
