"""Tests that validate models against holdout data, simple baselines and brute-force implementations."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lendmill import schemas
from lendmill.models import anomalies, forecast, outcomes, predictions, segments
from lendmill.operators import events
from lendmill.plans import models, tables
from lendmill.plans.sql_views import CLEANED_SQL, EVENTS_SQL, LOG_ORDER_SQL
from tests import samples
from tests.compare import assert_rows_equal, to_rows, to_sorted_rows, run_sql
from tests.samples import DAY, application, event, message


def as_pandas(df):
    return df.toArrow().to_pandas()


def area_under_curve(labels, scores):
    ranks = pd.Series(scores).rank()
    num_positives = labels.sum()
    return (ranks[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(labels) - num_positives)
    )


def test_approval_model_beats_credit_score_baseline_and_is_calibrated(
    spark, medium_dir
):
    scored_pdf = as_pandas(models.approval_model(spark, medium_dir))
    assert len(scored_pdf) > 1000
    baseline_auc = area_under_curve(
        scored_pdf.approved, scored_pdf.credit_score.fillna(670)
    )
    assert area_under_curve(scored_pdf.approved, scored_pdf.probability) > baseline_auc
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.approved.mean(), abs=0.03
    )


def test_review_outcome_model_meets_holdout_auc_threshold(spark, medium_dir):
    scored_pdf = as_pandas(models.review_outcome_model(spark, medium_dir))
    assert len(scored_pdf) > 300 and scored_pdf.application_id.is_unique
    assert area_under_curve(scored_pdf.approved, scored_pdf.probability) >= 0.68


def test_processing_time_model_beats_median_baseline(spark, medium_dir):
    medians = f"""
        SELECT employee_review_flag, median(processing_time_sec) FROM {CLEANED_SQL}
        WHERE processing_time_sec > 0 AND event_date < '{models.HOLDOUT_FROM}' GROUP BY ALL"""
    medians = dict(to_sorted_rows(run_sql(medians, medium_dir)))
    scored_rows = to_sorted_rows(models.processing_time_model(spark, medium_dir))
    model_error = sum(
        abs(math.log(predicted / actual)) for *_, actual, predicted in scored_rows
    )
    assert model_error <= 0.9 * sum(
        abs(math.log(medians[flag] / actual)) for *_, flag, actual, _ in scored_rows
    )


def test_call_interest_model_meets_holdout_auc_threshold_and_is_calibrated(
    spark, medium_dir
):
    scored_pdf = as_pandas(models.call_interest_model(spark, medium_dir))
    assert len(scored_pdf) > 2000
    assert area_under_curve(scored_pdf.interested, scored_pdf.probability) >= 0.57
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.interested.mean(), abs=0.03
    )


@pytest.mark.parametrize(
    ("query", "column", "highest"),
    [
        (models.approval_model, "probability", 1),
        (models.review_outcome_model, "probability", 1),
        (models.call_interest_model, "probability", 1),
        (models.processing_time_model, "predicted_sec", 1e6),
    ],
    ids=["approval", "review", "interest", "processing time"],
)
def test_predictions_are_in_range_on_edge_case_data(
    spark, awkward_dir, query, column, highest
):
    predicted = as_pandas(query(spark, awkward_dir))[column]
    assert predicted.between(0, highest, inclusive="neither").all()


def test_model_trained_on_one_example_scores_unseen_and_missing_features(spark):
    model = predictions.train_approval(
        predictions.decided_applications(samples.applications(spark, application()))
    )
    edge_cases = [
        {"requested_amount": amount, "channel": "new"}
        for amount in (math.nan, math.inf, -math.inf, -1.0, None)
    ]
    rows = [application(**overrides) for overrides in edge_cases] + [
        dict.fromkeys(schemas.APPLICATION.names)
    ]
    scored_pdf = as_pandas(
        predictions.score_approval(model, samples.applications(spark, *rows))
    )
    assert scored_pdf.probability.between(0, 1, inclusive="neither").all()


def test_approval_model_learns_high_cardinality_region_effects(spark):
    default_columns = {name: lit(value) for name, value in application().items()}
    overrides = {
        "region_code": (col("id") % 1000).cast("string"),
        "approved": col("id") % 2 == 0,
    }
    train_df = spark.range(0, 100_000, 1, 2).withColumns(default_columns | overrides)
    scored_pdf = as_pandas(
        predictions.score_approval(
            predictions.train_approval(train_df), train_df.where("id < 1000")
        )
    )
    assert (
        scored_pdf.probability[scored_pdf.approved].min() > 0.55
        and scored_pdf.probability[~scored_pdf.approved].max() < 0.45
    )


def test_call_scoring_has_no_target_leakage(spark, awkward_dir):
    train_df = predictions.label_calls(tables.calls(spark, awkward_dir))
    history_df = predictions.aggregate_client_history(train_df)
    planned_calls = samples.call("a"), samples.call(
        "b", call_status="missed", client_response=None, duration_sec=0
    )
    planned_calls = predictions.label_calls(samples.calls(spark, *planned_calls))
    scored_df = predictions.score_call_interest(
        predictions.train_call_interest(train_df, history_df), planned_calls, history_df
    )
    assert scored_df.select("probability").distinct().count() == 1


def test_forecast_beats_trailing_mean_without_lookahead(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    start_date = models.FORECAST_FROM
    forecast_pdf = as_pandas(models.daily_volume_forecast(spark, data_dir))
    trailing_mean_sql = f"""
        SELECT product_type, count(*) / 28 FROM {CLEANED_SQL}
        WHERE event_date >= '{start_date - timedelta(28)}' AND event_date < '{start_date}' GROUP BY ALL"""
    baseline = forecast_pdf.product_type.map(
        dict(to_sorted_rows(run_sql(trailing_mean_sql, data_dir)))
    )
    assert len(forecast_pdf) == 70
    assert (
        forecast_pdf.forecast_count - forecast_pdf.actual_count
    ).abs().sum() <= 0.9 * (baseline - forecast_pdf.actual_count).abs().sum()

    history_df = tables.applications(spark, data_dir).where(
        col("event_time") < str(start_date)
    )
    no_lookahead_df = forecast.forecast_daily_volume(history_df, start_date).drop(
        "actual_count"
    )
    assert_rows_equal(
        no_lookahead_df,
        list(
            forecast_pdf.drop(columns="actual_count").itertuples(index=False, name=None)
        ),
    )


def test_forecast_captures_weekly_seasonality_and_ignores_outliers(spark):
    volume_by_day = {day: 2 if day % 7 == 0 else 20 for day in range(56)} | {50: 400}
    rows = [
        application(event_time=samples.csv_timestamp(day * DAY))
        for day, count in volume_by_day.items()
        for _ in range(count)
    ]
    forecast_df = forecast.forecast_daily_volume(
        samples.applications(spark, *rows),
        samples.timestamp_at(56 * DAY).date(),
        days=3,
    )
    counts_by_product = defaultdict(list)
    for product, count in to_rows(
        forecast_df.orderBy("event_date").select("product_type", "forecast_count")
    ):
        counts_by_product[product].append(count)
    assert counts_by_product["cash_loan"] == pytest.approx(
        [2, 20, 20]
    ) and counts_by_product["bnpl"] == [0, 0, 0]


def test_forecast_uses_history_older_than_a_year(spark):
    rows = [
        application(event_time=samples.csv_timestamp(day * DAY))
        for day in range(14)
        for _ in range(5)
    ]
    forecast_df = forecast.forecast_daily_volume(
        samples.applications(spark, *rows),
        samples.timestamp_at(400 * DAY).date(),
        days=1,
    )
    assert_rows_equal(
        forecast_df.where("product_type = 'cash_loan'").select("forecast_count"),
        [(5.0,)],
    )


def test_segments_are_compact_and_customers_are_assigned_to_nearest_centroid(
    spark, medium_dir
):
    segments_pdf = as_pandas(models.customer_segments(spark, medium_dir))
    shares = segments_pdf[list(segments.SHARE_COLUMNS)]
    centroids = shares.groupby(segments_pdf.segment).mean()
    distances = ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(segments_pdf)), segments_pdf.segment]
    assert list(centroids.index) == [0, 1, 2, 3] and np.allclose(shares.sum(axis=1), 1)
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.98
    assert (
        assigned_distances.sum() <= 0.55 * ((shares - shares.mean()) ** 2).sum().sum()
    )


def test_segmentation_handles_fewer_product_mixes_than_segments(spark):
    valid_rows = [
        application("a"),
        application("a"),
        application("b", product_type="bnpl"),
    ]
    invalid_rows = [
        application("c", product_type="boat"),
        application(None),
        application(customer_id=None),
    ]
    segments_df = segments.segment_customers(
        samples.applications(spark, *valid_rows, *invalid_rows)
    )
    assert_rows_equal(segments_df, [("cust_1", 2, 0.5, 0.0, 0.0, 0.0, 0.5, 0)])


def test_outcome_probabilities_match_reference_fixed_point_iteration(
    spark, awkward_dir
):
    visits = f"""
        SELECT application_id, scoring_risk_level, decision_status,
            coalesce(list_contains([item.status FOR item IN documents], 'pending'), false)
        FROM {EVENTS_SQL} WHERE application_id IS NOT NULL ORDER BY application_id, {LOG_ORDER_SQL}"""
    visits = to_rows(run_sql(visits, awkward_dir))
    transitions = defaultdict(Counter)
    for visit, next_visit in zip(visits, [*visits[1:], (None,)]):
        transitions[visit[1:]][
            next_visit[1:] if next_visit[0] == visit[0] else visit[2] == "approved"
        ] += 1
    probs = dict.fromkeys(transitions, 0.0) | {True: 1.0, False: 0.0}
    for _ in range(2000):
        probs |= {
            state: sum(probs[target] * n for target, n in counts.items())
            / counts.total()
            for state, counts in transitions.items()
        }
    expected = [
        (*state, counts.total(), counts[True] + counts[False], probs[state])
        for state, counts in transitions.items()
    ]
    assert_rows_equal(
        models.decision_outcome_probabilities(spark, awkward_dir), expected
    )


def test_self_transitions_do_not_affect_outcome_probabilities(spark):
    review = "manual_review"
    status_histories = {
        "a": [review, review, review, "approved"],
        "b": [review, "rejected"],
        "c": [None, review],
    }
    payloads = [
        event(app_id, decision_status=status)
        for app_id, statuses in status_histories.items()
        for status in statuses
    ]
    parsed_df = events.parse(
        samples.messages(
            spark, *(message(offset, value) for offset, value in enumerate(payloads))
        )
    )
    actual_df = outcomes.outcome_probabilities(parsed_df)
    expected = [(review, 1 / 3), (None, 1 / 3), ("approved", 1.0), ("rejected", 0.0)]
    assert_rows_equal(
        actual_df.select("decision_status", "approval_probability"), expected
    )


def test_high_degree_state_is_solved_without_quadratic_transition_growth(
    spark, monkeypatch
):
    row_counts = []
    original_normalised = outcomes._normalised
    monkeypatch.setattr(
        outcomes,
        "_normalised",
        lambda df: row_counts.append(df.count()) or original_normalised(df),
    )
    status_histories = {
        i: ["queued", f"desk {i}", "queued", "rejected" if i % 4 else "approved"]
        for i in range(2400)
    }
    payloads = [
        event(f"loan_{i}", decision_status=status)
        for i, statuses in status_histories.items()
        for status in statuses
    ]
    actual_df = outcomes.outcome_probabilities(
        events.parse(
            samples.messages(spark, *map(message, range(len(payloads)), payloads))
        )
    )
    assert_rows_equal(
        actual_df.groupBy(F.round("approval_probability", 12)).count(),
        [(0.25, 2401), (1.0, 1), (0.0, 1)],
    )
    assert max(row_counts) < 4 * len(status_histories)


def test_outcome_probabilities_converge_with_repeated_state_cycles(spark):
    status_histories = {
        "a": ["manual_review", "queued"] * 500 + ["approved"],
        "b": [None, "queued", "rejected"],
    }
    payloads = [
        event(app_id, decision_status=status)
        for app_id, statuses in status_histories.items()
        for status in statuses
    ]
    parsed_df = events.parse(
        samples.messages(
            spark, *(message(offset, value) for offset, value in enumerate(payloads))
        )
    )

    actual_df = outcomes.outcome_probabilities(parsed_df)

    expected = [
        ("manual_review", 0.5),
        ("queued", 0.5),
        (None, 0.5),
        ("approved", 1.0),
        ("rejected", 0.0),
    ]
    assert_rows_equal(
        actual_df.select("decision_status", "approval_probability"), expected
    )


def test_rare_combination_of_common_values_is_top_anomaly(spark):
    bnpl = {"product_type": "bnpl", "requested_amount": 500.0, "term_months": 6}
    mortgage = {
        "product_type": "mortgage",
        "requested_amount": 300_000.0,
        "term_months": 60,
    }
    rows = [application(f"app_{i}", **(bnpl, mortgage)[i % 2]) for i in range(200)]
    rows.append(rows[0] | {"application_id": "planted", "term_months": 60})
    ranked_df = anomalies.score_anomalies(samples.applications(spark, *rows))
    assert_rows_equal(
        ranked_df.where("anomaly_rank = 1").select("application_id", "main_reason"),
        [("planted", "term")],
    )


def test_anomalies_are_ranked_by_descending_score(spark, awkward_dir):
    scored_pdf = as_pandas(models.application_anomaly_scores(spark, awkward_dir))
    ((num_applications,),) = to_sorted_rows(
        run_sql("SELECT count(DISTINCT application_id) FROM applications", awkward_dir)
    )
    assert (
        len(scored_pdf) == num_applications
        and np.isfinite(scored_pdf.anomaly_score).all()
    )
    assert (
        scored_pdf.anomaly_rank
        == scored_pdf.anomaly_score.rank(method="min", ascending=False)
    ).all()
