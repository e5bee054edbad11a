"""Test the corpus queries against their reference SQL, including under task retries."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from lendmill.llm import queries
from lendmill.llm.__main__ import main
from tests.compare import assert_rows_equal, assert_results_equal, run_sql
from tests.test_retries import fail_first_attempt

QUERIES_WITH_SQL = [
    queries.line_dedup,
    queries.top_k_search,
    queries.near_dedup,
    queries.exact_dedup,
    queries.substring_dedup,
    queries.url_filter,
]


def run_reference_sql(query, data_dir):
    return run_sql(getattr(queries, f"{query.__name__.upper()}_SQL"), data_dir)


@pytest.fixture
def lost_tasks(monkeypatch):
    original_read_table = queries.read_table
    monkeypatch.setattr(
        queries,
        "read_table",
        lambda *args: fail_first_attempt(original_read_table(*args).repartition(3)),
    )


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_sample_data(spark, medium_dir, query):
    assert_results_equal(query(spark, medium_dir), run_reference_sql(query, medium_dir))


@pytest.mark.parametrize("query", [queries.exact_dedup, queries.substring_dedup])
def test_query_is_unaffected_by_retried_tasks(spark, small_dir, lost_tasks, query):
    assert_results_equal(query(spark, small_dir), run_reference_sql(query, small_dir))


def test_packing_is_contiguous_after_retried_tasks(spark, small_dir, lost_tasks):
    global_offset = col("sequence_id") * 1024 + col("offset")
    totals_df = queries.packing(spark, small_dir).agg(
        count_distinct("doc_id"),
        F.max(global_offset + col("length")) - F.sum("length"),
        F.sum(when(col("start") == 0, col("doc_tokens"))) - F.sum("length"),
    )
    assert_rows_equal(totals_df, [(200, 0, 0)])


def test_cli_writes_query_result(spark, small_dir, tmp_path):
    main(["url_filter", "--data", small_dir, "--output", str(tmp_path)])
    assert_results_equal(
        spark.read.parquet(str(tmp_path / "url_filter")),
        run_reference_sql(queries.url_filter, small_dir),
    )
