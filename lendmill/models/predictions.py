"""Predicting approvals, review outcomes, processing times and interest in a call.

Each ``train_*`` function learns from past cases and returns a model that can be saved. The matching
``score_*`` function adds its prediction to any cases, using only what is known before the outcome.
"""

import math

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, exp, lit, ln, struct, when

from lendmill import schemas
from lendmill.functions import rules, times
from lendmill.models import linear
from lendmill.operators import campaigns, events
from lendmill.operators.applications import filter_valid_event_times
from lendmill.operators.rows import prepend_key_hash
from lendmill.operators.skew import look_up

# Smoothing prior: a client's history outweighs the global rate once it exceeds this many calls.
_PRIOR_CALLS = 10


def decided_applications(applications: DataFrame) -> DataFrame:
    """Return applications with a valid event time and a final decision, with an ``approved`` label."""
    status = col("decision_status")
    return filter_valid_event_times(
        applications.filter(status.isin(*schemas.FINAL_DECISIONS))
    ).withColumn("approved", status == "approved")


def train_approval(training_data: DataFrame) -> PipelineModel:
    """Train an approval classifier on score, amount, term, product, channel and region."""
    return linear.fit(_approval_features(training_data), col("approved"), "binomial")


def score_approval(model: PipelineModel, applications: DataFrame) -> DataFrame:
    """Add the ``probability`` of approval."""
    return linear.predict(model, _approval_features(applications), "probability")


def finished_reviews(parsed_events: DataFrame) -> DataFrame:
    """Return reviews that ended with a final decision, with an ``approved`` label."""
    status = col("last_status")
    return (
        extract_reviews(parsed_events)
        .filter(status.isin(*schemas.FINAL_DECISIONS))
        .withColumn("approved", status == "approved")
    )


def open_reviews(parsed_events: DataFrame) -> DataFrame:
    """Return reviews that are still awaiting a decision."""
    return extract_reviews(parsed_events).filter(col("last_status") == "manual_review")


def extract_reviews(parsed_events: DataFrame) -> DataFrame:
    """Return the first event and ``last_status`` of each application that began in manual review.

    ``review_started`` and ``review_ended`` are the timestamps of its first and last events.
    """
    payload_columns = [
        name
        for name in parsed_events.columns
        if name not in (*schemas.LOG_ORDER, "application_id")
    ]
    first_and_last = (
        parsed_events.filter(col("application_id").isNotNull())
        .groupBy(*prepend_key_hash("application_id"))
        .agg(
            F.min(struct(*schemas.LOG_ORDER, *payload_columns)).alias("first"),
            F.max(struct(*schemas.LOG_ORDER, "decision_status")).alias("last"),
        )
    )
    return first_and_last.filter(
        col("first.decision_status") == "manual_review"
    ).select(
        "application_id",
        col("first.msg_timestamp").alias("review_started"),
        col("last.msg_timestamp").alias("review_ended"),
        col("last.decision_status").alias("last_status"),
        *(f"first.{name}" for name in payload_columns),
    )


def train_review_outcome(training_data: DataFrame) -> PipelineModel:
    """Train a review approval classifier on each review's first event and that event's documents."""
    return linear.fit(_review_features(training_data), col("approved"), "binomial")


def score_review_outcome(model: PipelineModel, first_events: DataFrame) -> DataFrame:
    """Add the ``probability`` that the review ends in approval."""
    return linear.predict(model, _review_features(first_events), "probability")


def filter_valid_processing_times(applications: DataFrame) -> DataFrame:
    """The dated applications with a finite, positive processing time."""
    seconds = col("processing_time_sec")
    return filter_valid_event_times(
        applications.filter((seconds > 0) & (seconds < math.inf))
    )


def train_processing_time(training_data: DataFrame) -> PipelineModel:
    """Learn the logarithm of the processing time, so that errors count relative to the time taken."""
    return linear.fit(
        _processing_features(training_data), ln("processing_time_sec"), "gaussian"
    )


def score_processing_time(model: PipelineModel, applications: DataFrame) -> DataFrame:
    """Add the predicted processing time as ``predicted_sec``."""
    scored = linear.predict(model, _processing_features(applications), "predicted_sec")
    return scored.withColumn("predicted_sec", exp("predicted_sec"))


def label_calls(calls: DataFrame) -> DataFrame:
    """Return calls with a valid time, labeled by whether they reached an ``interested`` client."""
    is_interested = rules.reached_interested_client(
        col("call_status"), col("client_response")
    )
    return campaigns.with_valid_call_time(calls).withColumn("interested", is_interested)


def aggregate_client_history(labeled_calls: DataFrame) -> DataFrame:
    """Count total, answered and interested calls per client from the output of ``label_calls``."""
    client_history = labeled_calls.groupBy("client_id").agg(
        *(
            F.sum(value).alias(name)
            for name, value in _client_history_counters().items()
        )
    )
    return client_history.filter(col("client_id").isNotNull())


def train_call_interest(
    labeled_calls: DataFrame, client_history: DataFrame
) -> PipelineModel:
    """Train an interest classifier on hour, campaign, region and the stored ``aggregate_client_history`` output.

    Each call is first subtracted from its own client's history (leave-one-out) to prevent target leakage.
    """
    with_history = look_up(labeled_calls, client_history, ["client_id"], "left")
    leave_one_out = with_history.withColumns(
        {name: col(name) - value for name, value in _client_history_counters().items()}
    )
    return linear.fit(_call_features(leave_one_out), col("interested"), "binomial")


def score_call_interest(
    model: PipelineModel, planned_calls: DataFrame, client_history: DataFrame
) -> DataFrame:
    """Add the ``probability`` that a call planned for ``called_at`` reaches an interested client."""
    return linear.predict(
        model,
        _call_features(look_up(planned_calls, client_history, ["client_id"], "left")),
        "probability",
    )


def _approval_features(applications: DataFrame) -> DataFrame:
    numeric = [
        _standardize_score("credit_score"),
        _standardize_amount("requested_amount"),
        _standardize_term("term_months"),
    ]
    return linear.with_features(
        applications,
        numeric,
        _passthrough_columns("product_type", "channel", "region_code"),
    )


def _review_features(first_events: DataFrame) -> DataFrame:
    document_features = [
        linear.standardize(
            events.count_documents_with_status(col("documents"), status), 0, 1
        )
        for status in ("verified", "pending", "rejected")
    ]
    numeric = [
        _standardize_score("scoring_score"),
        _standardize_amount("loan_amount"),
        _standardize_term("loan_term_months"),
        *document_features,
    ]
    return linear.with_features(
        first_events, numeric, _passthrough_columns("region_code")
    )


def _processing_features(applications: DataFrame) -> DataFrame:
    review_flag = col("employee_review_flag")
    score = _standardize_score("credit_score")
    # Cross the flag with the risk band, which indicates how likely a review was if the flag is missing or inconsistent.
    review_category = concat_ws(
        "/", review_flag.cast("string"), rules.risk_band(col("credit_score"))
    )
    numeric = [
        score,
        when(review_flag, score).otherwise(0.0),
        _standardize_amount("requested_amount"),
    ]
    categorical = {
        "review": review_category,
        **_passthrough_columns(
            "employee_review_flag", "product_type", "channel", "region_code"
        ),
    }
    return linear.with_features(applications, numeric, categorical)


def _call_features(calls: DataFrame) -> DataFrame:
    # Dividing every count by the same smoothed total lets the model shrink a client's rate toward the global rate.
    smoothed_total = col("record_calls") + _PRIOR_CALLS
    numeric = [
        linear.standardize(col(name) / smoothed_total, 0, 0.25)
        for name in _client_history_counters()
    ]
    categorical = {
        "hour": times.utc_hour(col("called_at")),
        **_passthrough_columns("campaign_type", "region_code"),
    }
    return linear.with_features(calls, numeric, categorical)


def _client_history_counters() -> dict[str, Column]:
    return {
        "record_calls": lit(1),
        "record_answered": rules.is_answered(col("call_status")).cast("int"),
        "record_interested": col("interested").cast("int"),
    }


def _standardize_score(name: str) -> Column:
    return linear.standardize(
        when(rules.is_score_in_range(col(name)), col(name)), 670, 85
    )


def _standardize_amount(name: str) -> Column:
    return linear.standardize(ln(name), math.log(10_000), 1)


def _standardize_term(name: str) -> Column:
    return linear.standardize(col(name), 30, 18)


def _passthrough_columns(*names: str) -> dict[str, Column]:
    return {name: col(name) for name in names}
