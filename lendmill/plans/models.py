"""Models trained on earlier data, with predictions returned alongside the actual outcomes from a later period.

The SQL queries cannot reproduce predictions, but they specify the rows each model returns and all other columns.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from lendmill import schemas
from lendmill.functions import times
from lendmill.models import (
    anomalies,
    calibration,
    forecast,
    outcomes,
    predictions,
    segments,
)
from lendmill.plans import tables
from lendmill.plans.sql_views import (
    CLEANED_SQL,
    EVENTS_SQL,
    LOG_ORDER_SQL,
    TIMED_CALLS_SQL,
)
from lendmill.scratch import materialize, allocate_scratch_paths

HOLDOUT_FROM = date(2025, 5, 1)
FORECAST_FROM = date(2025, 6, 17)


def _is_holdout(timestamp_col: str) -> Column:
    return col(timestamp_col) >= times.utc_midnight(HOLDOUT_FROM)


def approval_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the approval model, then reload it and score the holdout set.

    Trains on final decisions before ``HOLDOUT_FROM``, using only score, amount, term, product, channel and region
    as features.
    """
    decided_applications = predictions.decided_applications(
        tables.applications(spark, data_dir, spread=True)
    )
    is_holdout = _is_holdout("event_timestamp")
    (model_path,) = allocate_scratch_paths(spark, "approval-model")
    predictions.train_approval(decided_applications.filter(~is_holdout)).save(
        model_path
    )
    scored = predictions.score_approval(
        PipelineModel.load(model_path), decided_applications.filter(is_holdout)
    )
    return scored.select(
        "application_id", "event_time", "credit_score", "approved", "probability"
    )


HELD_OUT_DECISIONS_SQL = f"""
    SELECT application_id, event_time, credit_score, is_approved = 1 AS approved
    FROM {CLEANED_SQL} WHERE is_approved + is_rejected = 1 AND event_date >= '{HOLDOUT_FROM}'"""


def review_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted approval probability and actual outcome for each manual review in the holdout set.

    Trains on reviews that ended before ``HOLDOUT_FROM`` and scores those that started on or after it. Features come
    only from each review's first event.
    """
    fields = (
        "decision_status",
        "scoring_score",
        "loan_amount",
        "loan_term_months",
        "region_code",
        "documents",
    )
    reviews = materialize(
        predictions.finished_reviews(tables.read_loan_events(spark, data_dir, *fields)),
        "reviews",
    )
    model = predictions.train_review_outcome(
        reviews.filter(~_is_holdout("review_ended"))
    )
    scored = predictions.score_review_outcome(
        model, reviews.filter(_is_holdout("review_started"))
    )
    return scored.select("application_id", "review_started", "approved", "probability")


HELD_OUT_REVIEWS_SQL = f"""
    SELECT application_id, review_started, statuses[-1] = 'approved' AS approved
    FROM (
        SELECT application_id, min(msg_timestamp) AS review_started,
            list(decision_status ORDER BY {LOG_ORDER_SQL}) AS statuses
        FROM {EVENTS_SQL} WHERE application_id IS NOT NULL GROUP BY ALL)
    WHERE statuses[1] = 'manual_review' AND statuses[-1] IN ('approved', 'rejected')
        AND review_started >= '{HOLDOUT_FROM}'"""


def processing_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each held-out application, the predicted and the real processing time.

    It learns from the rows before ``HOLDOUT_FROM`` and uses only product, channel, region, score, amount and the
    review flag.
    """
    valid_applications = predictions.filter_valid_processing_times(
        tables.applications(spark, data_dir, spread=True)
    )
    is_holdout = _is_holdout("event_timestamp")
    model = predictions.train_processing_time(valid_applications.filter(~is_holdout))
    scored = predictions.score_processing_time(
        model, valid_applications.filter(is_holdout)
    )
    return scored.select(
        "application_id",
        "event_time",
        "employee_review_flag",
        "processing_time_sec",
        "predicted_sec",
    )


HELD_OUT_PROCESSING_TIMES_SQL = f"""
    SELECT application_id, event_time, employee_review_flag, processing_time_sec FROM {CLEANED_SQL}
    WHERE processing_time_sec > 0 AND isfinite(processing_time_sec) AND event_date >= '{HOLDOUT_FROM}'"""


def call_interest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability of reaching an interested client and the actual outcome for each holdout call.

    Trains on calls before ``HOLDOUT_FROM``, using only hour, campaign, region and the client's history before that
    date as features.
    """
    calls = predictions.label_calls(tables.calls(spark, data_dir, spread=True))
    is_holdout = _is_holdout("called_at")
    client_history = materialize(
        predictions.aggregate_client_history(calls.filter(~is_holdout)), "clients"
    )
    model = predictions.train_call_interest(calls.filter(~is_holdout), client_history)
    scored = predictions.score_call_interest(
        model, calls.filter(is_holdout), client_history
    )
    return scored.select("call_id", "interested", "probability")


HELD_OUT_CALLS_SQL = f"""
    SELECT call_id, coalesce(call_status = 'answered' AND client_response = 'interested', false) AS interested
    FROM {TIMED_CALLS_SQL} WHERE called_at >= '{HOLDOUT_FROM}'"""


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each product's approval rate as a non-decreasing function of credit score.

    Returns one row per product and score with final decisions. ``fitted_rate`` is the isotonic least-squares fit of
    the observed approval rates.
    """
    return calibration.calibrate_scores(tables.applications(spark, data_dir))


# Max-min formula for isotonic regression: of the weighted means of all intervals containing a point, take the
# minimum for each interval start, then the maximum across starts.
SCORE_CALIBRATION_SQL = """
    WITH scores AS (
        SELECT product_type, credit_score, count(*) AS decided_count,
            count(*) FILTER (decision_status = 'approved') AS approved_count
        FROM applications
        WHERE credit_score BETWEEN 300 AND 850 AND decision_status IN ('approved', 'rejected')
        GROUP BY ALL),
    stretches AS (
        SELECT *, sum(approved_count) OVER so_far / sum(decided_count) OVER so_far AS rate
        FROM (SELECT *, unnest(range(300, credit_score + 1)) AS start FROM scores)
        WINDOW so_far AS (PARTITION BY product_type, start ORDER BY credit_score))
    SELECT product_type, credit_score, decided_count, approved_count, max(least_rate) AS fitted_rate
    FROM (
        SELECT *, min(rate) OVER (PARTITION BY product_type, start ORDER BY credit_score DESC) AS least_rate
        FROM stretches)
    GROUP BY ALL"""


def decision_outcome_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of eventual approval from each application state, based on observed transitions.

    A state consists of the risk level, decision status and whether any document is pending. An application's last
    event is terminal and counts as a success if it is an approval.
    """
    events = tables.read_loan_events(
        spark, data_dir, "scoring_risk_level", "decision_status", "documents"
    )
    return outcomes.outcome_probabilities(events)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by the mix of products they apply for.

    Returns one row per customer with the share of each known product. Customers with identical mixes are assigned
    to the same segment. Segment numbers are arbitrary.
    """
    return segments.segment_customers(tables.applications(spark, data_dir))


PRODUCT_MIXES_SQL = f"""
    SELECT customer_id, count(*) AS applications_count,
        {", ".join(f"count_if(product_type = '{name}') / count(*) AS {name}_share" for name in schemas.PRODUCTS)}
    FROM (SELECT DISTINCT customer_id, application_id, product_type FROM applications)
    WHERE customer_id IS NOT NULL AND application_id IS NOT NULL AND product_type IN {schemas.PRODUCTS}
    GROUP BY customer_id"""


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily application counts per product for two weeks starting at ``FORECAST_FROM``.

    Returns one row per known product and day, including days with no applications. The forecast uses only earlier
    data.
    """
    return forecast.forecast_daily_volume(
        tables.applications(spark, data_dir), FORECAST_FROM
    )


ACTUAL_VOLUMES_SQL = f"""
    SELECT product_type, event_date, count(event_time) AS actual_count
    FROM (SELECT unnest({list(schemas.PRODUCTS)}) AS product_type, DATE '{FORECAST_FROM}' + range::INT AS event_date
        FROM range(14))
    LEFT JOIN {CLEANED_SQL} USING (product_type, event_date)
    GROUP BY ALL"""


def application_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank applications by an anomaly score that combines amount, term, credit score, channel and timing.

    Returns one row per application, using its latest version. Rank 1 is the most anomalous, and ``main_reason`` is
    the feature that contributes most to the score.
    """
    return anomalies.score_anomalies(tables.applications(spark, data_dir, spread=True))
