"""Boundary tests for reports with hand-computed results: ties, equal timestamps, missing months and null groups."""

import math
from datetime import date

import pytest

from lendmill import schemas
from lendmill.operators import (
    campaigns,
    charts,
    customers,
    events,
    lifecycle,
    offsets,
    portfolio,
    quality,
    trials,
)
from lendmill.operators.applications import clean
from lendmill.plans.quality import TRIAL_CSV_OPTIONS, TRIAL_TIME_FORMAT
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
from tests.test_reports import make_parsed_events

pytestmark = pytest.mark.fast

JANUARY_END = "2025-01-31 23:59:59"
FEBRUARY = "2025-02-01 00:00:00"
APRIL = "2025-04-01 00:00:00"


def make_cleaned_applications(spark, *rows):
    return clean(samples.applications(spark, *rows))


def test_retention_and_risk_migration_count_new_applications_not_versions(spark):
    versions = [
        application(
            "a",
            event_time=JANUARY_END,
            decision_status="manual_review",
            credit_score=600,
        ),
        application("a", event_time=FEBRUARY, credit_score=700),
        application("other", event_time=JANUARY_END, customer_id="cust_2"),
    ]
    assert_rows_equal(
        customers.compute_retention(samples.applications(spark, *versions)),
        [("2025-01", 0, 2, 1.0)],
    )
    assert_rows_equal(
        portfolio.compute_risk_migration(samples.applications(spark, *versions)), []
    )

    returning_df = samples.applications(
        spark, *versions, application("b", event_time=APRIL, credit_score=720)
    )
    assert_rows_equal(
        customers.compute_retention(returning_df),
        [("2025-01", 0, 2, 1.0), ("2025-01", 3, 1, 0.5)],
    )
    assert_rows_equal(
        portfolio.compute_risk_migration(returning_df), [("high", "low", 1, 1.0)]
    )


def test_monthly_growth_requires_previous_calendar_month(spark):
    rows = [
        application(event_time=time)
        for time in (JANUARY_END, FEBRUARY, FEBRUARY, APRIL, "never")
    ]
    rows += [
        application(event_time=FEBRUARY, product_type=None, requested_amount=None)
    ] * 2
    expected = [
        ("2025-01", "cash_loan", 1, 1000.0, 1.0, None, 1000.0),
        ("2025-02", "cash_loan", 2, 2000.0, 0.5, 2.0, 3000.0),
        ("2025-02", None, 2, 0.0, 0.5, None, 0.0),
        ("2025-04", "cash_loan", 1, 1000.0, 1.0, None, 4000.0),
    ]
    assert_rows_equal(
        portfolio.compute_monthly_product_trend(
            make_cleaned_applications(spark, *rows)
        ),
        expected,
    )


def test_rolling_windows_span_calendar_days_not_rows(spark):
    statuses = {0: "approved", 6: "rejected", 7: None, 28: "approved"}
    rows = (
        application(event_time=csv_timestamp(day * DAY), decision_status=status)
        for day, status in statuses.items()
    )
    result = portfolio.compute_rolling_approval_rate(
        make_cleaned_applications(spark, *(row | {"region_code": None} for row in rows))
    )
    result = result.selectExpr("day(event_date)", "* EXCEPT (event_date)")
    expected = [
        (1, 1, 1, 1.0, 1.0),
        (7, 2, 2, 0.5, 0.5),
        (8, 2, 3, 0.0, 1 / 3),
        (29, 1, 3, 1.0, 1 / 3),
    ]
    assert_rows_equal(result, [(day, None, 1, *metrics) for day, *metrics in expected])


def test_score_cutoff_is_inclusive(spark):
    rows = [application(credit_score=score) for score in (699, 700, 299, 851, None)]
    rows.append(
        application(credit_score=850, decision_status="rejected", requested_amount=None)
    )
    result = portfolio.compute_score_cutoff_curve(
        make_cleaned_applications(spark, *rows)
    ).drop("product_type")
    expected = [
        (690, 3, 1.0, 2000.0, 0),
        (700, 2, 2 / 3, 1000.0, 1),
        (710, 1, 1 / 3, 0.0, 2),
        (850, 1, 1 / 3, 0.0, 2),
    ]
    assert_rows_equal(result.filter("cutoff IN (690, 700, 710, 850)"), expected)


def test_psi_uses_first_month_as_baseline_and_includes_850_in_last_bin(spark):
    scores = {JANUARY_END: 800, FEBRUARY: 850, APRIL: 799}
    rows = (
        application(event_time=time, credit_score=score)
        for time, score in scores.items()
    )
    result = portfolio.compute_score_stability_index(
        make_cleaned_applications(spark, *rows)
    ).select("event_month", "baseline_month", "psi")
    april_psi = 2 * (1 / 6.5) * math.log(1.5 / 0.5)
    assert_rows_equal(
        result,
        [
            ("2025-01", "2025-01", 0.0),
            ("2025-02", "2025-01", 0.0),
            ("2025-04", "2025-01", april_psi),
        ],
    )


def test_approval_rate_change_decomposes_into_mix_and_rate_effects(spark):
    def make_rows(time, region, *statuses):
        return [
            application(event_time=time, region_code=region, decision_status=status)
            for status in statuses
        ]

    january = make_rows(JANUARY_END, "north", "approved", None) + make_rows(
        JANUARY_END, "south", "approved", "approved"
    )
    february = (
        make_rows(FEBRUARY, "north", "approved")
        + make_rows(FEBRUARY, None, "rejected") * 3
    )
    result = portfolio.decompose_approval_rate_change(
        make_cleaned_applications(
            spark, *january, *february, *make_rows(APRIL, "north", None)
        )
    )
    expected = [
        ("north", 1, 2, -0.1875, 0.1875),
        ("south", 0, 2, -0.5, 0.0),
        (None, 3, 0, 0.0, 0.0),
    ]
    assert_rows_equal(
        result.drop("product_type", "risk_level"),
        [("2025-02", *row) for row in expected],
    )


def test_cube_distinguishes_nulls_from_totals_and_counts_distinct_applications(spark):
    rows = (
        application("a"),
        application("a", channel=None, decision_status="rejected"),
        application(None, channel=None),
    )
    cube_df = charts.build_approval_cube(
        make_cleaned_applications(spark, *rows)
    ).filter("rolled_up >= 14")
    result = cube_df.select(
        "rolled_up", "channel", "rows_count", "applications_count", "approval_rate"
    )
    assert_rows_equal(
        result, [(14, "web", 1, 1, 1.0), (14, None, 2, 1, 0.5), (15, None, 3, 1, 2 / 3)]
    )


def test_funnel_counts_distinct_clients_and_interest_only_for_answered_calls(spark):
    rows = [call("a"), call("b", duration_sec=-5), call("c", client_id=None)]
    rows += [
        call("d", client_id="client_2", call_status="missed"),
        call("e", campaign_type=None, call_status="busy"),
    ]
    result = campaigns.build_funnel(samples.calls(spark, *rows)).drop("region_code")
    assert_rows_equal(
        result, [("cash_loan", 4, 3, 2, 1, 1, 120, 1.0), (None, 1, 0, 1, 0, 0, 0, None)]
    )


def test_peak_concurrency_treats_back_to_back_calls_as_non_overlapping(spark):
    intervals = [
        (0, 10),
        (10, 10),
        (10, 0),
        (DAY - 5, 10),
        (DAY + 4, 1),
        (DAY + 60, 5),
        (DAY + 60, 5),
    ]
    rows = (
        call(str(i), call_time=csv_timestamp(start), duration_sec=duration)
        for i, (start, duration) in enumerate(intervals)
    )
    result = campaigns.compute_peak_concurrency(samples.calls(spark, *rows)).drop(
        "region_code"
    )
    assert_rows_equal(
        result,
        [
            (date(2025, 3, 1), 3, 1, timestamp_at(0)),
            (date(2025, 3, 2), 3, 2, timestamp_at(DAY + 4)),
        ],
    )


def test_velocity_window_includes_lower_bound_and_excludes_current_second(spark):
    submissions = [
        ("a", 0),
        ("b", 0),
        ("c", HOUR),
        ("d", HOUR + 1),
        ("a", HOUR),
        ("e", 30 * DAY + HOUR),
    ]
    df = samples.applications(
        spark,
        *(
            application(app_id, event_time=csv_timestamp(second))
            for app_id, second in submissions
        ),
    )
    result = customers.application_velocity(df).drop("customer_id", "filed_at")
    assert_rows_equal(
        result,
        [
            ("a", 0, 0, 0),
            ("b", 0, 0, 0),
            ("c", 2, 2, 2),
            ("d", 1, 3, 3),
            ("e", 0, 0, 2),
        ],
    )


def test_decision_history_starts_new_period_per_status_change_and_breaks_ties_by_offset(
    spark,
):
    statuses = [
        (0, "manual_review"),
        (5, None),
        (6, "manual_review"),
        (9, "approved"),
        (9, "manual_review"),
    ]
    events_df = make_parsed_events(
        spark,
        *((sent_sec, event(decision_status=status)) for sent_sec, status in statuses),
    )
    expected = [
        (1, "manual_review", timestamp_at(0), timestamp_at(9), False, 2),
        (2, "approved", timestamp_at(9), timestamp_at(9), False, 1),
        (3, "manual_review", timestamp_at(9), None, True, 1),
    ]
    assert_rows_equal(
        lifecycle.build_decision_history(events_df).drop("application_id"), expected
    )


def test_turnaround_groups_completed_reviews_by_start_month(spark):
    review_event = event(decision_status="manual_review")
    result = lifecycle.compute_review_turnaround(
        make_parsed_events(
            spark,
            (-10, review_event),
            (-5, review_event),
            (20, event()),
            (30, review_event),
        )
    )
    assert_rows_equal(result, [("2025-02", 1, 30.0, 30.0, 30.0, 30.0)])


def test_document_completeness_uses_only_latest_event(spark):
    documents = [
        ("passport", "rejected"),
        ("passport", "verified"),
        ("bank_statement", None),
        ("selfie", "verified"),
    ]
    latest_event = event(
        "a",
        documents=[
            {"type": doc_type, "status": status} for doc_type, status in documents
        ],
    )
    events_df = make_parsed_events(
        spark,
        (9, latest_event),
        (0, event("a", documents=[])),
        (0, event("b")),
        (0, event("b", documents=None)),
    )
    expected = [
        ("a", "employment_contract,income_statement", "bank_statement", 1),
        ("b", "bank_statement,employment_contract,income_statement,passport", "", 0),
    ]
    assert_rows_equal(
        lifecycle.document_completeness(events_df).drop("decision_status"), expected
    )


def test_backlog_has_end_of_day_snapshot_for_each_day_with_messages(spark):
    timed_events = [
        (0, event(app_id, decision_status="manual_review")) for app_id in "ab"
    ]
    timed_events += [
        (DAY - 1, event("a")),
        (DAY, None),
        (DAY, event("b", decision_status=None)),
        (3 * DAY, event("b")),
    ]
    messages = samples.messages(
        spark,
        *(
            message(offset, payload, second)
            for offset, (second, payload) in enumerate(timed_events)
        ),
    )
    expected = [
        (date(2025, 3, 1), 1, 1000),
        (date(2025, 3, 2), 1, 1000),
        (date(2025, 3, 4), 0, 0),
    ]
    assert_rows_equal(
        lifecycle.compute_manual_review_backlog(messages, events.parse(messages)),
        expected,
    )


def test_schema_drift_lists_each_field_type_in_valid_json_objects(spark):
    payloads = [
        '{"loan":{"amount":1}}',
        '{"loan":{"amount":"1","fee":{"deep":1}}}',
        '{"loan":null}',
        '{"loan":',
        "[1]",
    ]
    result = quality.detect_schema_drift(
        samples.messages(
            spark, *(message(i, payload, i) for i, payload in enumerate(payloads))
        )
    )
    expected = [
        ("loan", "object", 2, timestamp_at(0), timestamp_at(1), True),
        ("loan", "null", 1, timestamp_at(2), timestamp_at(2), True),
        ("loan.amount", "number", 1, timestamp_at(0), timestamp_at(0), True),
        ("loan.amount", "string", 1, timestamp_at(1), timestamp_at(1), True),
        ("loan.fee", "object", 1, timestamp_at(1), timestamp_at(1), False),
    ]
    assert_rows_equal(result, expected)


def test_arrival_lag_uses_max_preceding_timestamp_in_partition(spark):
    rows = [
        message(offset, None, sent_sec)
        for offset, sent_sec in enumerate(
            [2 * HOUR, 2 * HOUR, HOUR, HOUR - 0.001, -DAY]
        )
    ]
    result = offsets.compute_arrival_lag(
        samples.messages(spark, *rows, message(9, None, partition=1))
    ).drop("topic")
    expected = [
        (0, date(2025, 3, 1), 4, 2, 1, 0, 3_600_001),
        (0, date(2025, 2, 28), 1, 1, 1, 1, 26 * 3_600_000),
        (1, date(2025, 3, 1), 1, 0, 0, 0, 0),
    ]
    assert_rows_equal(result, expected)


def test_reconciliation_accounts_for_difference_between_row_and_id_counts(spark):
    rows = (
        [application("a")] * 3
        + [application("a", channel=None)]
        + [application(None)] * 2
    )
    result = quality.reconcile_daily_counts(
        samples.applications(spark, *rows, application("a", event_time="soon"))
    )
    assert_rows_equal(
        result, [(date(2025, 3, 1), 6, 1, 2, 2, 1), (None, 1, 1, 0, 0, 0)]
    )


def test_application_rules_count_violations_without_false_positives_on_nulls(spark):
    cases = {
        "missing_id": {"application_id": None},
        "bad_time": {"event_time": "2025-02-30 00:00:00"},
        "score_range": {"credit_score": 851, "risk_level": "low"},
        "risk_mismatch": {"credit_score": 720},
        "over_granted": {"approved_amount": 1000.01},
        "rejected_with_amount": {"decision_status": "rejected"},
        "review_skipped": {
            "decision_status": "manual_review",
            "employee_review_flag": None,
        },
        "repeated_id": {"application_id": "sound"},
    }
    rows = [
        application(f"{count}/{i}") | overrides
        for count, overrides in enumerate(cases.values(), 1)
        for i in range(count)
    ]
    rows += [
        application("sound", credit_score=None, approved_amount=1000.0),
        application("ok", requested_amount=None),
    ]
    result = quality.count_application_violations(samples.applications(spark, *rows))
    assert_rows_equal(
        result, [(rule, count, count / 38) for count, rule in enumerate(cases, 1)]
    )


def test_call_rules_count_violations_without_false_positives_on_nulls(spark):
    cases = {
        "unknown_client": {"client_id": "Client_1"},
        "bad_time": {"call_time": None},
        "negative_duration": {"duration_sec": -1},
        "response_without_answer": {"call_status": "missed"},
        "follow_up_mismatch": {"client_response": "not_interested"},
    }
    rows = [
        call(**overrides)
        for count, overrides in enumerate(cases.values(), 1)
        for _ in range(count)
    ]
    result = quality.count_call_violations(
        samples.calls(spark, *rows, call(duration_sec=0), call(duration_sec=None))
    )
    assert_rows_equal(
        result, [(rule, count, count / 17) for count, rule in enumerate(cases, 1)]
    )


def test_message_key_must_match_application_id_exactly(spark):
    keys = [b"loan_1", b"LOAN_1", b"", None]
    rows = [message(offset, event(), msg_key=key) for offset, key in enumerate(keys)]
    rows += [message(8, event(None)), message(9, "{")]
    assert_rows_equal(
        quality.audit_message_keys(samples.messages(spark, *rows)),
        [("loans", 0, 4, 1, 2)],
    )


def test_csv_options_comparison_counts_gained_lost_and_changed_values(spark):
    records = [
        ("1.csv", line_no, 1, line)
        for line_no, line in enumerate(
            ["header", ' a," t",unknown,"",,,, 5', "b,,,,,,,5"]
        )
    ]
    lines_df = spark.createDataFrame(
        records, "file_name string, line_no long, part_no int, line_text string"
    )
    result = trials.compare_csv_options(lines_df, schemas.CALL, TRIAL_CSV_OPTIONS)
    result = result.filter("gained_count + lost_count + changed_count > 0")
    assert_rows_equal(
        result,
        [
            ("call_id", 2, 0, 0, 1),
            ("client_id", 2, 0, 1, 0),
            ("duration_sec", 2, 1, 0, 0),
        ],
    )


def test_time_format_comparison_parses_strictly(spark):
    valid_in_both = ["Z"]
    gained = [".120Z", "+03:00", ".001-00:30"]
    lost = ["+03", "+0530"]
    invalid_in_both = ["", "z", ".12Z", ".1234Z", "+25:00", "Z\n"]
    payloads = [
        event(submitted_at=f"2025-03-01T09:05:00{suffix}")
        for suffix in valid_in_both + gained + lost + invalid_in_both
    ]
    payloads += [event(submitted_at="2025-02-30T00:00:00Z"), ""]
    messages = samples.messages(spark, *map(message, range(len(payloads)), payloads))
    assert_rows_equal(
        trials.compare_time_format(messages, TRIAL_TIME_FORMAT),
        [("submitted_at", 13, 3, 2, 0)],
    )
