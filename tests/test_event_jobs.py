"""Tests for parsing, publishing, compacting and re-nesting loan events. Malformed payloads are synthetic."""

import json
from datetime import UTC, datetime

import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import greatest, lit

from lendmill.jobs import events as jobs
from lendmill.operators import events
from lendmill.plans.event_steps import processed_at
from lendmill.plans.tables import scratch_table
from lendmill.sources import datasets
from lendmill.sources.kafka import KafkaLog
from lendmill.sources.login import Login
from lendmill.sources.message_log import StoredLog
from lendmill.storage import CATALOG_PREFIX
from lendmill.streaming import ingest, runner
from tests import fake_broker, samples
from tests.compare import (
    assert_rows_equal,
    assert_results_equal,
    to_rows,
    to_sorted_rows,
)
from tests.samples import DAY, event, iso_timestamp, message, write_lines
from tests.stops import stopped


def flatten_values(spark, *values):
    return events.flatten_messages(
        samples.messages(
            spark, *(message(offset, value) for offset, value in enumerate(values))
        )
    )


def test_flatten_drops_blank_payloads_and_returns_nulls_for_malformed_payloads(spark):
    flat_df = flatten_values(
        spark,
        None,
        "",
        " \t\r\n",
        "{bad",
        "null",
        "[]",
        "5",
        "{}",
        event()[:-1],
        event()[:60],
    )
    null_row = (*[None] * 9, -1, None, None)
    assert_rows_equal(
        flat_df.select("kafka_offset", *events.FLAT_EVENT_COLUMNS),
        [(offset, *null_row) for offset in range(3, 10)],
    )


def test_flatten_emits_one_row_per_document_and_at_least_one_per_event(spark):
    duplicate_documents = [{"type": "passport", "status": "pending"}] * 2
    flat_df = flatten_values(
        spark,
        *(
            event(documents=documents)
            for documents in ([], None, "none", [None], duplicate_documents)
        ),
    )
    assert_rows_equal(
        flat_df.select("kafka_offset", "document_type", "documents_count"),
        [
            (0, None, 0),
            (1, None, -1),
            (2, None, -1),
            (3, None, 1),
            (4, "passport", 2),
            (4, "passport", 2),
        ],
    )


def test_type_mismatch_nulls_only_the_affected_field(spark):
    amounts = ["7", 1.5, 3_000_000_000, {"value": 7}, [7], True]
    flat_df = flatten_values(
        spark,
        *(
            event(7, loan={"amount": amount, "term_months": 6}, extra=1)
            for amount in amounts
        ),
    )
    actual_df = flat_df.select(
        "application_id", "loan_amount", "loan_term_months", "decision_status"
    )
    assert_rows_equal(actual_df, [("7", None, 6, "approved")] * len(amounts))


def test_decode_replaces_invalid_utf8_bytes(spark):
    decoded_df = events.decode(
        samples.messages(spark, message(0, None, msg_value=b"\xff{"))
    )
    assert_rows_equal(
        decoded_df.select("payload", "is_event", "is_object"),
        [("\ufffd{", True, False)],
    )


def test_flat_rows_include_processing_timestamp(spark, awkward_dir):
    start_time = datetime.now(UTC).replace(tzinfo=None)
    ((timestamp,),) = to_sorted_rows(
        processed_at(spark, awkward_dir).select("processed_at").distinct()
    )
    assert start_time <= timestamp <= datetime.now(UTC).replace(tzinfo=None)


def test_publish_rejects_files_with_invalid_lines_and_preserves_per_key_order(
    spark, tmp_path
):
    lines = [event(f"loan_{i % 3}", note=i) for i in range(12)]
    unkeyed_lines = [' {"note": "é"} ', '{"application_id":null}']
    write_lines(tmp_path / "in" / "1.jsonl", *lines[:6], "", *unkeyed_lines)
    write_lines(tmp_path / "in" / "2.jsonl", event("refused"), "", "  ", "{} junk")
    write_lines(tmp_path / "later" / "3.jsonl", *lines[6:])
    log = StoredLog(spark, str(tmp_path / "log"), partitions=2)

    report_df = jobs.publish(spark, str(tmp_path / "in"), log)
    total_bytes = sum(len(line.encode()) for line in [*lines[:6], *unkeyed_lines])
    assert_rows_equal(
        report_df,
        [
            ("1.jsonl", "published", None, 8, 6, total_bytes, 0.0),
            ("2.jsonl", "refused", 3, 0, 0, 0, 0.0),
        ],
    )

    jobs.publish(spark, str(tmp_path / "later"), log)
    published = to_sorted_rows(
        log.read().select(
            "msg_partition", "msg_offset", "msg_key", events.payload_text()
        )
    )
    assert sorted(value for *_, key, value in published if key is None) == sorted(
        unkeyed_lines
    )
    for i in range(3):
        key_rows = sorted(row for row in published if row[2] == f"loan_{i}".encode())
        assert [value for *_, value in key_rows] == lines[i::3]
        assert len({partition for partition, *_ in key_rows}) == 1
    for partition in range(2):
        offsets = sorted(
            offset
            for msg_partition, offset, *_ in published
            if msg_partition == partition
        )
        assert offsets == list(range(len(offsets)))


def test_publish_raises_and_writes_nothing_for_missing_input(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.publish(
            spark,
            str(tmp_path / "absent.jsonl"),
            StoredLog(spark, str(tmp_path / "log")),
        )
    assert not (tmp_path / "log").exists()


def test_publish_missing_deduplicates_by_payload_bytes(spark, tmp_path):
    log = StoredLog(spark, str(tmp_path / "log"))
    reformatted_event = json.dumps(json.loads(event()))
    log.append(samples.messages(spark, message(0, event()), message(1, None)))
    input_dir = write_lines(
        tmp_path / "in" / "1.jsonl",
        event(),
        reformatted_event,
        "oops",
        reformatted_event,
        "",
    )
    result = jobs.publish_missing(spark, input_dir, log)
    assert_rows_equal(result.sent, [("1.jsonl", 2, "loan_1", reformatted_event)])
    assert_rows_equal(result.skipped, [("1.jsonl", 3, "oops", "not_json")])
    assert jobs.publish_missing(spark, input_dir, log).sent.isEmpty()
    assert log.read().count() == 3


def test_files_to_table_rerun_does_not_lose_or_duplicate_rows(spark, tmp_path):
    input_dir = write_lines(tmp_path / "in" / "1.jsonl", event("a"), event("a"))
    log_dir, checkpoint_dir, output_dir = (
        str(tmp_path / name) for name in ("log", "checkpoint", "flat")
    )
    with stopped(ingest, "flatten_events"):
        jobs.files_to_table(spark, input_dir, log_dir, checkpoint_dir, output_dir)
    jobs.files_to_table(spark, input_dir, log_dir, checkpoint_dir, output_dir)
    write_lines(tmp_path / "in" / "2.jsonl", event("a"), event("b"))
    jobs.files_to_table(spark, input_dir, log_dir, checkpoint_dir, output_dir)
    output_df = datasets.read_dataset(spark, output_dir)
    assert len(output_df.columns) == 17
    assert_rows_equal(
        output_df.select("application_id"), [("a",), ("a",), ("a",), ("b",)]
    )


def test_resumed_publish_matches_uninterrupted_publish(spark, tmp_path):
    input_dir = write_lines(
        tmp_path / "in" / "1.jsonl", event("a"), event("a"), event("a", note=1)
    )
    write_lines(tmp_path / "in" / "2.jsonl", event("refused"), "cut off")
    uninterrupted_log, resumed_log = (
        StoredLog(spark, str(tmp_path / name)) for name in ("unbroken", "resumed")
    )
    expected_df = jobs.publish(spark, input_dir, uninterrupted_log)

    with stopped(StoredLog, "_note_ends"):
        jobs.publish(spark, input_dir, resumed_log, last_line=1)
    assert resumed_log.read().count() == 1
    for _ in range(2):
        assert_results_equal(
            jobs.publish(spark, input_dir, resumed_log, resume=True), expected_df
        )

    assert_results_equal(
        *(log.read().drop("msg_timestamp") for log in (resumed_log, uninterrupted_log))
    )


def test_end_offsets_need_no_scan_unless_a_write_was_interrupted(
    spark, tmp_path, monkeypatch
):
    log = StoredLog(spark, str(tmp_path), "loans", partitions=1)
    lines_df = spark.sql(
        "SELECT 'file' AS file_name, id AS line_no, 'a' AS message_key, '{}' AS payload FROM range(2)"
    )
    log.publish(lines_df)
    with stopped(StoredLog, "_write", after=True):
        log.publish(lines_df)
    log.publish(lines_df)
    assert_rows_equal(
        log.read().select("msg_offset"), [(offset,) for offset in range(6)]
    )
    monkeypatch.delattr(StoredLog, "read")
    assert log.end_offsets() == {"loans": {"0": 6}}


def make_kafka_log(spark, tmp_path, **kwargs):
    cloudpickle.register_pickle_by_value(fake_broker)
    spark.dataSource.register(fake_broker.FakeBroker)
    login = Login(fake_broker.USERNAME, fake_broker.PASSWORD)
    connector = fake_broker.FakeBroker.name()
    return KafkaLog(
        spark, str(tmp_path / "broker"), "loans", login, connector=connector, **kwargs
    )


def test_hot_key_is_published_in_order_and_in_bounded_batches(spark, tmp_path):
    lines = [event("hot", note=i) for i in range(20)]
    write_lines(tmp_path / "in" / "1.jsonl", *lines[:13])
    log = make_kafka_log(spark, tmp_path, wave_lines=8)
    jobs.publish(spark, write_lines(tmp_path / "in" / "2.jsonl", *lines[13:]), log)
    task_batches = [
        json.loads(path.read_text())
        for path in sorted((tmp_path / "broker" / "loans").iterdir())
    ]
    assert [value for batch in task_batches for _, value in batch] == lines and max(
        map(len, task_batches)
    ) == 8


def test_events_published_to_broker_are_ingested_into_flat_table(spark, tmp_path):
    log = make_kafka_log(spark, tmp_path)
    checkpoint_dir = str(tmp_path / "checkpoint")
    output_dir = str(tmp_path / "flat")

    input_dir = write_lines(
        tmp_path / "in" / "1.jsonl",
        event("a", decision_status="manual_review"),
        event("a"),
    )
    jobs.publish(spark, input_dir, log)
    jobs.flatten(log, checkpoint_dir, output_dir)
    write_lines(tmp_path / "in" / "2.jsonl", event("b"))
    jobs.publish_missing(spark, input_dir, log)
    jobs.flatten(log, checkpoint_dir, output_dir)

    assert_rows_equal(
        log.read().select("msg_offset", "msg_key"), [(0, b"a"), (1, b"a"), (2, b"b")]
    )
    assert_rows_equal(
        spark.read.parquet(output_dir).select(
            "kafka_topic", "kafka_offset", "application_id", "decision_status"
        ),
        [
            ("loans", 0, "a", "manual_review"),
            ("loans", 1, "a", "approved"),
            ("loans", 2, "b", "approved"),
        ],
    )


def test_compaction_preserves_committed_rows_and_respects_target_file_size(
    spark, tmp_path
):
    timestamps = [iso_timestamp(0)] * 300 + [iso_timestamp(40 * DAY), None]
    log = StoredLog(spark, str(tmp_path / "log"))
    source_dir = str(tmp_path / "flat")
    log.append(
        samples.messages(
            spark,
            *(
                message(offset, event(submitted_at=ts))
                for offset, ts in enumerate(timestamps)
            ),
        )
    )
    checkpoint_dir = str(tmp_path / "checkpoint")
    runner.append_to_parquet(
        events.flatten_messages(log.stream(checkpoint_dir)), checkpoint_dir, source_dir
    )
    committed_df = spark.read.parquet(source_dir)
    # Copy a data file to simulate an uncommitted file left by a failed batch.
    (tmp_path / "flat" / "part-99999.parquet").write_bytes(
        next((tmp_path / "flat").glob("part-*")).read_bytes()
    )

    def compact_and_count_files(target_file_mib):
        summary_df = jobs.compact(
            spark, source_dir, str(tmp_path / "out"), target_file_mib
        )
        return dict(to_rows(summary_df.select(jobs.MONTH, "files_count")))

    file_counts = compact_and_count_files(0.01)
    assert (
        file_counts["2025-03"] > 1 and file_counts["2025-04"] == file_counts[None] == 1
    )
    assert compact_and_count_files(128) == {"2025-03": 1, "2025-04": 1, None: 1}
    assert_results_equal(
        spark.read.parquet(str(tmp_path / "out" / jobs.COMPACTED)).drop(jobs.MONTH),
        committed_df,
    )


def test_compaction_writes_month_partitions_without_sorting(
    spark, tmp_path, monkeypatch
):
    plans, original_write = [], datasets.write_parquet

    def capture_plan_and_write(df, output_dir, name, partition_by):
        with scratch_table(spark, name) as location:
            table_name = location.removeprefix(CATALOG_PREFIX)
            df.limit(0).write.partitionBy(*partition_by).saveAsTable(table_name)
            plans.append(
                spark.sql(
                    f"EXPLAIN INSERT INTO {table_name} SELECT * FROM {{rows}}", rows=df
                ).first()[0]
            )
        return original_write(df, output_dir, name, partition_by)

    source_dir = str(tmp_path / "flat")
    flatten_values(
        spark, event(), event(submitted_at=iso_timestamp(40 * DAY))
    ).write.parquet(source_dir)
    monkeypatch.setattr(datasets, "write_parquet", capture_plan_and_write)
    summary_df = jobs.compact(spark, source_dir, str(tmp_path / "out"))
    (plan,) = plans
    assert "WriteFiles" in plan and "Sort [" not in plan
    assert_rows_equal(
        summary_df.select(jobs.MONTH, "files_count"), [("2025-03", 1), ("2025-04", 1)]
    )


def test_nested_export_round_trips_to_flat_rows(spark, tmp_path):
    documents = [
        {"type": "b", "status": None},
        {"type": None, "status": "x"},
        {"type": "b", "status": "é"},
        None,
    ]
    payloads = (
        event('q"\\\n\x1f💶', documents=documents),
        event(customer=None, documents=None),
        event(None),
    )
    flat_df = flatten_values(spark, *payloads)
    nested_df = jobs.export_nested(flat_df, str(tmp_path))
    lines = [
        line
        for path in (tmp_path / jobs.NESTED).glob("part-*")
        for line in path.read_text("utf-8").splitlines()
    ]
    assert sorted(lines) == sorted(
        payload for (payload,) in to_sorted_rows(nested_df.select("payload"))
    )
    for line in lines:
        assert (
            line.lower()
            == json.dumps(
                json.loads(line), separators=(",", ":"), ensure_ascii=False
            ).lower()
        )
    with_id_df = flat_df.filter("application_id IS NOT NULL").select(
        *events.FLAT_EVENT_COLUMNS
    )
    expected_df = with_id_df.withColumn(
        "documents_count", greatest("documents_count", lit(0))
    )
    assert_results_equal(
        flatten_values(spark, *lines).select(*events.FLAT_EVENT_COLUMNS), expected_df
    )
