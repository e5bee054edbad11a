"""Tests for the physical plan properties that queries need in order to scale to large datasets."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, udf

from lendmill.functions import csv_text
from lendmill.jobs import applications, calls
from lendmill.plans.catalog import QUERIES
from lendmill.sources.keyed_table import KeyedTable
from tests import samples
from tests.compare import assert_rows_equal


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(name):
        QUERIES[name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written_plans(monkeypatch, capsys):
    """Capture the physical plan of every DataFrame written as Parquet, in write order."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        writer._df.explain("formatted")
        plans.append(capsys.readouterr().out)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def columns_read(plan):
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: (.*)", plan)
    ]


def test_cleaning_needs_no_shuffle(plan_of):
    assert "Exchange" not in plan_operators(plan_of("applications_cleaned"))


@pytest.mark.parametrize("name", ["agg_by_region_product", "agg_by_channel"])
def test_mart_uses_partial_aggregation_before_single_shuffle(plan_of, name):
    plan = plan_of(name)
    assert [
        operator
        for operator in plan_operators(plan)
        if "Aggregate" in operator or operator == "Exchange"
    ] == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]
    assert "event_time" not in columns_read(plan)[0]


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("apps_by_decision", {"application_id", "decision_status"}),
        ("apps_by_day", {"application_id", "event_time"}),
        ("approval_pct_by_risk", {"risk_level", "decision_status"}),
        ("avg_amount_by_product", {"product_type", "requested_amount"}),
        ("documents_by_status", {"msg_value"}),
    ],
)
def test_chart_query_prunes_unused_columns(plan_of, name, columns):
    assert columns_read(plan_of(name)) == [columns]


@pytest.mark.parametrize(
    "name", ["loan_events_flat", "documents_by_status", "document_completeness"]
)
def test_each_payload_is_parsed_once(plan_of, name):
    assert plan_of(name).count("from_json(") == 1


def test_filter_and_window_group_limit_are_pushed_down(plan_of):
    plan = plan_of("top_customers_by_region")
    assert re.search(r"PushedFilters: .*Equal\w+\(decision_status,approved\)", plan)
    assert plan_operators(plan).count("WindowGroupLimit") == 2


@pytest.mark.usefixtures("cluster_paths")
@pytest.mark.parametrize(
    "name",
    [
        "application_velocity",
        "reapplication_after_rejection",
        "call_follow_up_delay",
        "call_to_application_attribution",
        "call_peak_concurrency",
        "call_frequency_cap",
        "processing_time_percentiles",
        "customer_overview",
        "campaign_uplift",
        "duplicate_applications",
        "application_version_changes",
        "review_survival",
    ],
)
def test_timeline_reports_avoid_cross_joins_broadcasts_and_python_udfs(plan_of, name):
    forbidden_pattern = re.compile("Cartesian|NestedLoop|Broadcast|Python|Pandas")
    assert not [
        operator
        for operator in plan_operators(plan_of(name))
        if forbidden_pattern.search(operator)
    ]


@pytest.mark.parametrize(
    "job", [calls.load, calls.upsert, applications.merge_deliveries]
)
def test_delivery_is_parsed_once(spark, tmp_path, monkeypatch, job):
    make_row = (
        samples.application if job is applications.merge_deliveries else samples.call
    )
    table_path = str(tmp_path / "table")
    if job is calls.upsert:
        calls.overwrite_table(samples.calls(spark), table_path)
    parse_count = spark.sparkContext.accumulator(0)
    original_typed_fields = csv_text.typed_fields

    def typed_fields_spy(schema):
        key_column, *other_columns = original_typed_fields(schema)
        return [
            udf(lambda value: parse_count.add(1) or value)(key_column).alias(
                schema.names[0]
            ),
            *other_columns,
        ]

    monkeypatch.setattr(csv_text, "typed_fields", typed_fields_spy)
    job(
        spark,
        samples.write_csv(
            tmp_path / "in" / "1.csv", make_row("a"), make_row("b"), make_row("c")
        ),
        table_path,
    )
    assert parse_count.value == 3


def test_upsert_shuffles_once_and_does_not_broadcast_keys(
    spark, tmp_path, written_plans
):
    def make_df(start, end, value):
        return spark.range(start, end).select("id", lit(value).alias("value"))

    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.replace(make_df(0, 3, "old"))
    table.upsert(make_df(2, 4, "new"), replacing=make_df(0, 1, "old"))
    assert [
        operator
        for operator in plan_operators(written_plans[-1])
        if "Exchange" in operator
    ] == ["Exchange"]
    assert_rows_equal(table.read(), [(1, "old"), (2, "new"), (3, "new")])


def test_write_and_merge_each_shuffle_full_application_rows_once(
    spark, tmp_path, configure, written_plans
):
    def count_full_row_shuffles(plan):
        # A cached plan is printed twice (initial and final) with the same expression IDs, so deduplicate the matches.
        return len(
            set(
                re.findall(
                    r"^\(\d+\) Exchange\nInput (.*channel#.*)", plan, re.MULTILINE
                )
            )
        )

    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    table_path = str(tmp_path / "current")
    applications.write_current_table(
        samples.applications(spark, *map(samples.application, "aab")), table_path
    )
    assert plan_operators(written_plans[-1]).count("Exchange") == 1

    delivery_path = samples.write_csv(
        tmp_path / "in" / "1.csv", *map(samples.application, "bc")
    )
    merged_df = applications.merge_deliveries(spark, delivery_path, table_path)
    # One of the two shuffles involves only the incoming delivery.
    assert count_full_row_shuffles(written_plans[-1]) == 2
    assert_rows_equal(
        merged_df.select("application_id", "origin"),
        [("a", "stored"), ("b", "delivered"), ("c", "delivered")],
    )
