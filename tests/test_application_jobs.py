"""Tests for the outputs, idempotency and failure recovery of the application file jobs."""

import math
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from lendmill import schemas, storage
from lendmill.jobs import applications as jobs
from lendmill.jobs import incremental
from lendmill.operators import applications, marts
from lendmill.sources import datasets
from tests import samples
from tests.compare import assert_rows_equal, assert_results_equal, to_rows
from tests.samples import DAY, application, csv_timestamp, write_csv
from tests.stops import stopped


def test_clean_fills_only_null_measures_and_keeps_all_rows(spark):
    dirty_row = application(
        requested_amount=None,
        approved_amount=math.nan,
        credit_score=None,
        decision_status="Approved",
    )
    cleaned_df = applications.clean(
        samples.applications(
            spark, dirty_row, dirty_row, application(event_time="soon")
        )
    )
    columns = (
        "requested_amount",
        "approved_amount",
        "credit_score",
        "event_month",
        "is_approved",
        "is_rejected",
    )
    expected = [(0.0, math.nan, None, "2025-03", 0, 0)] * 2 + [
        (1000.0, 900.0, 700, None, 1, 0)
    ]
    assert_rows_equal(cleaned_df.select(*columns), expected)


def test_averages_treat_null_amounts_as_zero_and_ignore_null_scores(spark):
    rows = application(requested_amount=100.0), application(
        requested_amount=None, credit_score=None
    )
    mart_df = marts.build(
        applications.clean(samples.applications(spark, *rows)), marts.BY_CHANNEL
    )
    assert_rows_equal(
        mart_df.select(
            "applications_count", "avg_requested_amount", "avg_credit_score"
        ),
        [(2, 50.0, 700.0)],
    )


def test_marts_have_expected_column_counts_and_daily_mart_is_sorted(spark, tmp_path):
    event_times = [
        csv_timestamp(2 * DAY),
        "never",
        csv_timestamp(0),
        csv_timestamp(DAY),
        csv_timestamp(0),
    ]
    input_dir = write_csv(
        tmp_path / "in" / "1.csv",
        *(application(event_time=time) for time in event_times),
    )
    outputs = jobs.build_marts(spark, input_dir, str(tmp_path / "out"))
    column_counts = {
        name: len(pq.read_table(tmp_path / "out" / name).schema) for name in outputs
    }
    assert column_counts == {
        "applications_cleaned": 20,
        "agg_by_region_product": 14,
        "agg_by_day": 10,
        "agg_by_channel": 11,
    }
    daily_counts = pq.read_table(
        tmp_path / "out" / "agg_by_day", columns=["event_date", "applications_count"]
    )
    assert to_rows(daily_counts) == [
        (None, 1),
        (date(2025, 3, 1), 2),
        (date(2025, 3, 2), 1),
        (date(2025, 3, 3), 1),
    ]


def test_rerun_after_failure_overwrites_all_datasets(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    old_dir = write_csv(
        tmp_path / "old" / "1.csv",
        application(),
        application(event_time=csv_timestamp(40 * DAY)),
    )
    new_dir = write_csv(
        tmp_path / "new" / "1.csv", application("app_2", channel="branch")
    )
    with stopped(datasets, "write_parquet", at_call=3):
        jobs.build_marts(spark, old_dir, output_dir, by_month=True)
    outputs = jobs.build_marts(spark, new_dir, output_dir, by_month=True)
    assert_rows_equal(
        outputs[jobs.CLEANED].select("application_id", "event_month"),
        [("app_2", "2025-03")],
    )
    for mart in marts.MARTS:
        assert_rows_equal(outputs[mart.name].select("applications_count"), [(1,)])


def test_validation_accepts_or_quarantines_every_record(spark, tmp_path):
    # The input includes intentionally malformed lines.
    header = ",".join(schemas.APPLICATION.names)
    valid_line = samples.csv_line(application(region_code="Velt, outer"))
    invalid_rows = [
        application(credit_score="high", term_months="1.5"),
        application(None),
        application(event_time=None),
    ]
    lines = [
        "",
        header,
        valid_line,
        " ",
        f"{valid_line},",
        "app_9",
        header,
        *map(samples.csv_line, invalid_rows),
    ]
    outputs = jobs.validate_applications(
        spark,
        samples.write_lines(tmp_path / "in" / "1.csv", *lines),
        str(tmp_path / "out"),
    )
    assert_rows_equal(
        outputs[jobs.ACCEPTED].select("line_no", "region_code", "term_months"),
        [(3, "Velt, outer", 12)],
    )
    assert_rows_equal(
        outputs[jobs.QUARANTINE].select("line_no", "reason", "column_name"),
        [
            (5, "field_count", None),
            (6, "field_count", None),
            (7, "ill_typed", "requested_amount"),
            (8, "ill_typed", "term_months"),
            (9, "no_id", None),
            (10, "bad_time", None),
        ],
    )


def test_merge_ignores_late_stale_versions_even_after_failure(spark, tmp_path):
    table_path = str(tmp_path / "current")
    jobs.write_current_table(
        samples.applications(
            spark, application("a", event_time=csv_timestamp(5)), application("b")
        ),
        table_path,
    )
    newer_row = application("b", event_time=csv_timestamp(9), channel=None)
    first_dir = write_csv(
        tmp_path / "first" / "1.csv", newer_row, application("c"), application(None)
    )
    late_dir = write_csv(
        tmp_path / "late" / "2.csv",
        application("a", event_time=csv_timestamp(4)),
        application("b"),
    )
    columns = ("application_id", "event_time", "channel", "origin")

    with stopped(storage, "create_text"):
        jobs.merge_deliveries(spark, first_dir, table_path)
    expected_before = [
        ("a", csv_timestamp(5), "web", "stored"),
        ("b", csv_timestamp(0), "web", "stored"),
    ]
    assert_rows_equal(
        datasets.read_dataset(spark, table_path).select(*columns), expected_before
    )

    for input_dir in (first_dir, late_dir, first_dir):
        merged_df = jobs.merge_deliveries(spark, input_dir, table_path)
    expected_after = [
        expected_before[0],
        ("b", csv_timestamp(9), None, "delivered"),
        ("c", csv_timestamp(0), "web", "delivered"),
    ]
    assert_rows_equal(merged_df.select(*columns), expected_after)
    quarantine_df = spark.read.parquet(
        str(tmp_path / "current" / "reports" / "0000000002" / jobs.QUARANTINE)
    )
    assert_rows_equal(
        quarantine_df.select("file_name", "application_id"), [("1.csv", None)]
    )


@pytest.mark.usefixtures("cluster_paths")
def test_current_table_keeps_latest_version_of_skewed_key(spark, tmp_path):
    versions = (
        application("a", event_time=csv_timestamp(second)) for second in range(100)
    )
    current_df = jobs.write_current_table(
        samples.applications(spark, *versions, application("b")), str(tmp_path)
    )
    assert_rows_equal(
        current_df.select("application_id", "event_time"),
        [("a", csv_timestamp(99)), ("b", csv_timestamp(0))],
    )


def test_daily_mart_counts_each_delivery_exactly_once(spark, tmp_path):
    output_dir = str(tmp_path / "mart")
    daily_marts = [marts.BY_DAY]
    history = [
        application(requested_amount=0.004),
        application(event_time=csv_timestamp(DAY)),
        application(event_time=None),
    ]
    first_batch = [application(requested_amount=0.004), application(event_time="never")]
    second_batch = [application(event_time=csv_timestamp(2 * DAY))]
    # Both deliveries use the same file name.
    input_dirs = [
        write_csv(tmp_path / name / "today.csv", *rows)
        for name, rows in (("first", first_batch), ("second", second_batch))
    ]

    incremental.initialize_marts(
        samples.applications(spark, *second_batch), output_dir, daily_marts
    )
    incremental.initialize_marts(
        samples.applications(spark, *history), output_dir, daily_marts
    )
    with stopped(storage, "create_text", at_call=2):
        incremental.refresh_marts(spark, input_dirs[0], output_dir)
    for input_dir in (*input_dirs, input_dirs[0]):
        (mart_df,) = incremental.refresh_marts(spark, input_dir, output_dir).values()

    full_df = applications.clean(
        samples.applications(spark, *history, *first_batch, *second_batch)
    )
    assert_results_equal(mart_df.drop("refreshed"), marts.build(full_df, marts.BY_DAY))
    assert_rows_equal(
        mart_df.filter(col("refreshed")).select("event_date"),
        [(None,), (date(2025, 3, 1),)],
    )


def test_file_is_counted_once_across_equivalent_input_paths(spark, tmp_path):
    output_dir = str(tmp_path / "mart")
    input_dir = tmp_path / "in box"
    write_csv(input_dir / "day1" / "1.csv", application("a"), application("b"))
    incremental.initialize_marts(
        samples.applications(spark, application()), output_dir, [marts.BY_DAY]
    )
    for input_path in (
        input_dir / "day1",
        input_dir,
        input_dir / "*" / "*.csv",
        f"file://{input_dir}/day1/1.csv",
    ):
        (mart_df,) = incremental.refresh_marts(
            spark, str(input_path), output_dir
        ).values()
        assert_rows_equal(mart_df.select("applications_count"), [(3,)])


def test_refresh_updates_all_marts_after_partial_failure(spark, tmp_path):
    output_dir = str(tmp_path / "marts")
    history = [application(), application(channel=None, region_code=None)]
    new_rows = [
        application(channel=None, requested_amount=0.005),
        application(event_time=None, channel="branch"),
    ]
    input_dir = write_csv(tmp_path / "in" / "1.csv", *new_rows)
    incremental.initialize_marts(samples.applications(spark, *history), output_dir)
    with stopped(storage, "create_text", at_call=3):
        incremental.refresh_marts(spark, input_dir, output_dir)

    outputs = incremental.refresh_marts(spark, input_dir, output_dir)

    full_df = applications.clean(samples.applications(spark, *history, *new_rows))
    for mart in marts.MARTS:
        assert_results_equal(
            outputs[mart.name].drop("refreshed"), marts.build(full_df, mart)
        )
    by_channel_df = outputs[marts.BY_CHANNEL.name].select("channel", "refreshed")
    assert_rows_equal(by_channel_df, [("web", False), ("branch", True), (None, True)])


def test_missing_input_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.build_marts(spark, str(tmp_path / "absent"), str(tmp_path / "out"))
