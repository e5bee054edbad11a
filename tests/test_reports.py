"""Tests for reports on small inputs with hand-computed results."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import col

from lendmill.operators import (
    campaigns,
    events,
    lifecycle,
    portfolio,
    profiling,
    quality,
    scorecard,
    versions,
)
from tests import samples
from tests.compare import assert_rows_equal
from tests.samples import (
    DAY,
    HOUR,
    application,
    timestamp_at,
    call,
    event,
    message,
    csv_timestamp,
)

pytestmark = pytest.mark.fast


def make_parsed_events(spark, *timed_events):
    rows = (
        message(offset, payload, sent_sec)
        for offset, (sent_sec, payload) in enumerate(timed_events)
    )
    return events.parse(samples.messages(spark, *rows))


def test_volume_anomalies_flag_missing_and_doubled_days_and_ignore_future_dates(spark):
    daily_counts = dict.fromkeys(range(28), 50) | {15: 0, 20: 100, 21: 60}
    rows = [
        application(event_time=csv_timestamp(day * DAY))
        for day, count in daily_counts.items()
        for _ in range(count)
    ]
    rows += [application(event_time=time) for time in (None, "2099-12-31 00:00:00")]
    result = quality.detect_volume_anomalies(samples.applications(spark, *rows))
    assert_rows_equal(
        result,
        [(date(2025, 3, 16), 0, 50.0, "low"), (date(2025, 3, 21), 100, 50.0, "high")],
    )


@pytest.mark.parametrize("length", [10, 40])
def test_volume_anomalies_flag_every_day_of_long_outage(spark, length):
    rows = [
        application(event_time=csv_timestamp(day * DAY))
        for day in (*range(14), 14 + length)
        for _ in range(50)
    ]
    result = quality.detect_volume_anomalies(samples.applications(spark, *rows))
    assert_rows_equal(
        result,
        [
            (timestamp_at(day * DAY).date(), 0, 50.0, "low")
            for day in range(14, 14 + length)
        ],
    )


def test_profile_distinguishes_null_from_empty_and_reports_top_value_share(spark):
    rows = [("a", 1, None), ("a", -4, None), ("", None, None), (None, 1, None)]
    result = profiling.profile_columns(
        spark.createDataFrame(rows, "name string, amount int, flag boolean")
    )
    assert_rows_equal(
        result,
        [
            ("name", 1, 2, 0.5, 0, 1, None, None),
            ("amount", 1, 2, 0.5, None, None, -4.0, 1.0),
            ("flag", 4, 0, None, None, None, None, None),
        ],
    )


def test_spelling_variants_map_to_most_common_spelling(spark):
    rows = (
        application(channel=channel)
        for channel in ("web", "web", "Web", " WEB ", "branch", None)
    )
    result = profiling.find_spelling_variants(
        samples.applications(spark, *rows), ["channel", "region_code"]
    )
    assert_rows_equal(
        result, [("channel", "Web", 1, "web"), ("channel", " WEB ", 1, "web")]
    )


def test_auc_gives_tied_scores_half_weight(spark):
    cases = [
        (600, "rejected"),
        (700, "rejected"),
        (700, "approved"),
        (800, "approved"),
        (900, "rejected"),
        (1, None),
    ]
    rows = [
        application(credit_score=score, decision_status=status)
        for score, status in cases
    ]
    result = scorecard.compute_score_discrimination(
        samples.applications(spark, *rows, application(product_type=None))
    )
    assert_rows_equal(
        result.drop("event_month"),
        [("cash_loan", 2, 2, 0.875, 0.75, 0.5), (None, 1, 0, None, None, None)],
    )


def test_information_value_is_positive_only_for_predictive_features(spark):
    rows = application(channel="web"), application(
        channel=None, decision_status="rejected"
    )
    result = scorecard.compute_weights_of_evidence(
        samples.applications(spark, *rows)
    ).filter("information_value > 0")
    weight = math.log(3)
    assert_rows_equal(
        result.select("trait", "bin", "weight"),
        [("channel", "web", weight), ("channel", None, -weight)],
    )


def test_runoff_uses_equal_installments_and_excludes_withdrawn_approvals(spark):
    loan = application("a", term_months=3)
    withdrawn = application(
        "b", event_time=csv_timestamp(1), decision_status="rejected"
    )
    rows = (
        loan,
        loan,
        application("b"),
        withdrawn,
        application("c", term_months=2**31 - 1),
    )
    result = portfolio.compute_runoff(samples.applications(spark, *rows)).drop(
        "product_type"
    )
    schedule = [
        ("2025-04", 1, 300.0, 600.0),
        ("2025-05", 1, 300.0, 300.0),
        ("2025-06", 1, 300.0, 0.0),
    ]
    assert_rows_equal(result, [*schedule, (None, 1, 900.0, None)])


def test_runoff_accounts_for_all_approved_principal(spark):
    edge_cases = [{"term_months": term} for term in (None, 0, -3, 600, 601)] + [
        {"event_time": "soon"}
    ]
    result = portfolio.compute_runoff(
        samples.applications(
            spark,
            *(
                application(str(i), **overrides)
                for i, overrides in enumerate(edge_cases)
            )
        )
    )
    assert_rows_equal(
        result.groupBy(col("due_month").isNull()).sum("principal_due"),
        [(False, 900.0), (True, 4500.0)],
    )


def test_diff_versions_ignores_duplicate_rows(spark):
    original = application(decision_status="manual_review")
    updated = application(event_time=csv_timestamp(5), channel=None)
    result = versions.diff_versions(
        samples.applications(
            spark, updated, original, original, application(event_time=None)
        )
    )
    assert_rows_equal(
        result,
        [
            (
                "app_1",
                timestamp_at(0),
                timestamp_at(5),
                "decision_status,channel",
                "manual_review",
                "approved",
            )
        ],
    )


def test_same_request_with_new_id_within_one_day_is_duplicate(spark):
    seconds_by_id = {"a": 0, "b": 0, "c": DAY, "d": 2 * DAY + 1}
    rows = [
        application(app_id, event_time=csv_timestamp(second))
        for app_id, second in seconds_by_id.items()
    ]
    rows += [
        application("a", event_time=csv_timestamp(9)),
        application("e", term_months=6),
        application("f", customer_id=None),
    ]
    result = versions.find_duplicate_requests(samples.applications(spark, *rows))
    assert_rows_equal(
        result.select("application_id", "repeats_id", "gap_sec"),
        [("b", "a", 0), ("c", "b", DAY)],
    )


def test_uplift_compares_answered_with_unanswered_calls(spark):
    calls = (
        call("a"),
        call("b", client_id="client_2", call_status=None),
        call("c", client_id=None),
    )
    applications = application(event_time=csv_timestamp(7 * DAY)), application(
        customer_id="cust_2", event_time=csv_timestamp(7 * DAY + 1)
    )
    result = campaigns.compute_uplift(
        samples.applications(spark, *applications), samples.calls(spark, *calls)
    )
    assert_rows_equal(result, [("cash_loan", 1, 1, 1.0, 0.0, 1.0, math.sqrt(2))])


def test_review_survival_right_censors_open_reviews(spark):
    def make_review(app_id):
        return event(app_id, decision_status="manual_review")

    timed_events = [
        (0, make_review("a")),
        (0, make_review("b")),
        (0, make_review("c")),
        (3 * HOUR, make_review("d")),
        (-1, event("c")),
    ]
    result = lifecycle.review_survival(
        make_parsed_events(
            spark, *timed_events, (HOUR, event("a")), (5 * HOUR, event("b"))
        )
    )
    assert_rows_equal(
        result.drop("scoring_risk_level"),
        [(1, 4, 1, 0.75), (2, 3, 0, 0.75), (5, 2, 1, 0.375)],
    )


def test_verification_time_starts_at_first_pending_status(spark):
    pending_event = event(
        "a", documents=[{"type": "passport", "status": "pending"}, None]
    )
    result = lifecycle.compute_verification_times(
        make_parsed_events(
            spark,
            (0, pending_event),
            (20, pending_event),
            (50, event("a")),
            (9, event("b")),
        )
    )
    assert_rows_equal(result, [("passport", 1, 50.0, 50.0, 50.0, 50.0)])
