"""Tests for purging inactive customers."""

from datetime import date

from lendmill.jobs import retention
from lendmill.operators import events
from lendmill.sources import datasets
from tests import samples
from tests.compare import assert_rows_equal
from tests.samples import application, timestamp_at, call, event, message, csv_timestamp
from tests.stops import stopped

CUTOFF = date(2025, 3, 1)
TABLES = (retention.APPLICATIONS, retention.CALLS, retention.FLAT_ROWS)


def test_rerun_after_interruption_purges_only_customers_last_seen_before_cutoff(
    spark, tmp_path
):
    application_rows = [
        ("cust_1", csv_timestamp(-9)),
        ("cust_1", "never"),
        ("cust_2", csv_timestamp(-9)),
        ("cust_3", None),
        (None, csv_timestamp(-9)),
    ]
    call_rows = [
        ("client_1", csv_timestamp(-1)),
        ("client_2", csv_timestamp(0)),
        ("cust_1", csv_timestamp(9)),
        (None, csv_timestamp(-9)),
    ]
    message_rows = map(
        message,
        range(3),
        [event(documents=[{}, {}]), event(customer_id="cust_4"), "{"],
        [-5, -0.5, -5],
    )
    source_dfs = (
        samples.applications(
            spark,
            *(
                application(customer_id=customer_id, event_time=time)
                for customer_id, time in application_rows
            )
        ),
        samples.calls(
            spark,
            *(
                call(client_id=client_id, call_time=time)
                for client_id, time in call_rows
            )
        ),
        events.flatten_messages(samples.messages(spark, *message_rows)),
    )
    source_paths, purged_paths = (
        [str(tmp_path / folder / name) for name in TABLES]
        for folder in ("lake", "purged")
    )
    for df, path in zip(source_dfs, source_paths):
        df.write.parquet(path)

    with stopped(datasets, "write_parquet", at_call=2):
        retention.purge_inactive(spark, *source_paths, CUTOFF, str(tmp_path / "purged"))
    purge_report = retention.purge_inactive(
        spark, *source_paths, CUTOFF, str(tmp_path / "purged")
    )

    assert_rows_equal(
        purge_report,
        [
            ("cust_1", timestamp_at(-1), 2, 1, 2),
            ("cust_4", timestamp_at(-0.5), 0, 0, 1),
        ],
    )
    applications_df, calls_df, flat_events_df = map(spark.read.parquet, purged_paths)
    assert_rows_equal(
        applications_df.select("customer_id", "event_time"), application_rows[2:]
    )
    assert_rows_equal(calls_df.select("client_id", "call_time"), call_rows[1:])
    assert_rows_equal(flat_events_df.select("kafka_offset"), [(2,)])
    assert_rows_equal(
        retention.purge_inactive(spark, *purged_paths, CUTOFF, str(tmp_path / "again")),
        [],
    )
