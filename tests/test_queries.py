"""Tests comparing each catalog query with its reference SQL."""

import pytest

from lendmill.plans import calls, catalog, dashboard, events, models, streams
from tests.compare import assert_results_equal, to_rows, run_sql

REFERENCE_SQL = {
    name: sql for name in catalog.QUERIES if (sql := catalog.get_reference_sql(name))
}

# These queries have a column that cannot be expressed in SQL, so the reference SQL covers only the other columns.
PARTIAL_REFERENCE_SQL = {
    "loan_events_compaction": events.FLAT_ROWS_BY_MONTH_SQL,
    "stream_rate_limit": streams.FLAT_ROWS_PER_MESSAGE_SQL,
    "dashboard_export_job": dashboard.EXPORT_CONTROL_TOTALS_SQL,
    "export_summary": calls.CALLS_ROW_COUNT_SQL,
    "approval_model": models.HELD_OUT_DECISIONS_SQL,
    "review_outcome_model": models.HELD_OUT_REVIEWS_SQL,
    "processing_time_model": models.HELD_OUT_PROCESSING_TIMES_SQL,
    "call_interest_model": models.HELD_OUT_CALLS_SQL,
    "customer_segments": models.PRODUCT_MIXES_SQL,
    "daily_volume_forecast": models.ACTUAL_VOLUMES_SQL,
}
ALL_SQL = REFERENCE_SQL | PARTIAL_REFERENCE_SQL


def assert_matches_reference_sql(spark, name, data_dir):
    actual_df = catalog.QUERIES[name](spark, data_dir)
    expected = run_sql(ALL_SQL[name], data_dir)
    assert_results_equal(
        (
            actual_df
            if name in REFERENCE_SQL
            else actual_df.select(*expected.column_names)
        ),
        expected,
    )


@pytest.mark.parametrize("name", ALL_SQL)
def test_query_matches_reference_sql_on_sample_data(spark, small_dir, name):
    assert_matches_reference_sql(spark, name, small_dir)


@pytest.mark.usefixtures("cluster_paths")
@pytest.mark.parametrize("name", ALL_SQL)
def test_query_matches_reference_sql_on_edge_case_data(spark, awkward_dir, name):
    assert_matches_reference_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", catalog.QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    if name in ALL_SQL:
        assert_matches_reference_sql(spark, name, empty_dir)
    else:
        assert catalog.QUERIES[name](spark, empty_dir).count() == 0


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("agg_by_day", "event_date"),
        ("sort_by_day", "event_date"),
        ("calls_by_region", "calls_count"),
        ("calls_by_status", "calls_count"),
        ("sort_by_count_desc", "campaign_type"),
        ("calls_preview", "call_id"),
    ],
)
def test_sorted_query_returns_rows_in_order(spark, awkward_dir, name, column):
    actual = catalog.QUERIES[name](spark, awkward_dir).toArrow().select([column])
    assert to_rows(actual) == to_rows(
        run_sql(REFERENCE_SQL[name], awkward_dir).select([column])
    )


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in catalog.QUERIES.values())
