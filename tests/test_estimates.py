"""Tests that approximate queries match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from lendmill.operators.sketches import QUANTILES
from lendmill.plans import estimates
from lendmill.plans.sql_views import CLEANED_SQL
from tests.compare import to_sorted_rows, run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close(approx, exact, rel_tol):
    """Assert that keys and row counts match and each estimate is within ``max(rel_tol * exact count, 2)``."""
    approx_counts, exact_counts = (
        {row[:-1]: row[-1] for row in to_sorted_rows(result)}
        for result in (approx, exact)
    )
    assert approx_counts.keys() == exact_counts.keys()
    assert all(
        abs(approx_counts[key] - count) <= max(rel_tol * count, 2)
        for key, count in exact_counts.items()
    )


def test_distinct_applications_are_within_three_percent(spark, data_dir):
    exact_sql = f"""
        SELECT unnest(['day', 'month', 'all']) AS grain, unnest([event_date::VARCHAR, event_month, 'all']) AS period,
            application_id
        FROM {CLEANED_SQL} WHERE application_id IS NOT NULL AND event_date IS NOT NULL"""
    exact_sql = f"SELECT grain, period, count(*), count(DISTINCT application_id) FROM ({exact_sql}) GROUP BY ALL"
    assert_close(
        estimates.approx_distinct_applications(spark, data_dir),
        run_sql(exact_sql, data_dir),
        0.03,
    )


def test_active_customers_are_within_five_percent(spark, data_dir):
    exact_sql = f"""
        SELECT DISTINCT region_code, event_date, count(*) OVER (PARTITION BY region_code, event_date),
            count(DISTINCT customer_id)
                OVER (PARTITION BY region_code ORDER BY event_date RANGE INTERVAL 29 DAYS PRECEDING)
        FROM {CLEANED_SQL} WHERE customer_id IS NOT NULL AND event_date IS NOT NULL"""
    assert_close(
        estimates.approx_active_customers(spark, data_dir),
        run_sql(exact_sql, data_dir),
        0.05,
    )


def test_quantiles_are_observed_values_within_half_percent_rank_error(spark, data_dir):
    exact_sql = """
        SELECT product_type, risk_level, list(requested_amount ORDER BY requested_amount)
        FROM applications WHERE isfinite(requested_amount) GROUP BY ALL"""
    amounts_by_group = {
        (product, risk): amounts
        for product, risk, amounts in to_sorted_rows(run_sql(exact_sql, data_dir))
    }
    for product, risk, count, *quantiles in to_sorted_rows(
        estimates.approx_amount_quantiles(spark, data_dir)
    ):
        amounts = amounts_by_group.pop((product, risk))
        assert count == len(amounts) and quantiles == sorted(quantiles)
        for percentile, amount in zip(QUANTILES, quantiles, strict=True):
            lower_rank = bisect_left(amounts, amount)
            upper_rank = bisect_right(amounts, amount)
            assert (
                lower_rank < upper_rank
                and lower_rank / count - 0.005
                <= percentile / 100
                <= upper_rank / count + 0.005
            )
    assert not amounts_by_group


def test_frequent_customers_include_all_heavy_hitters_and_exclude_rare_customers(
    spark, data_dir
):
    exact_sql = "SELECT customer_id, count(*) FROM applications WHERE customer_id IS NOT NULL GROUP BY ALL"
    exact_counts = dict(to_sorted_rows(run_sql(exact_sql, data_dir)))
    total = sum(exact_counts.values())
    approx_rows = to_sorted_rows(estimates.approx_frequent_customers(spark, data_dir))
    assert {
        customer for customer, count in exact_counts.items() if count >= 0.002 * total
    } <= {row[0] for row in approx_rows}
    for customer, estimate, total_rows in approx_rows:
        assert total_rows == total and exact_counts[customer] >= 0.001 * total >= abs(
            estimate - exact_counts[customer]
        )
