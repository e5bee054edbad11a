"""The lender's fixed business rules for applications and marketing calls."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

# Valid credit score range and the lower bounds of the medium and low risk bands.
MIN_SCORE, MAX_SCORE = 300, 850
MEDIUM_RISK_FROM, LOW_RISK_FROM = 620, 720

# Fractions of the requested amount that may be granted.
GRANT_FACTORS = (1.0, 0.9, 0.8, 0.7)

# Client responses that require a follow-up call.
FOLLOW_UP_RESPONSES = ("interested", "callback_requested", "needs_more_info")


def is_score_in_range(score: Column) -> Column:
    """Return whether a credit score is within the valid range, or null if the score is null."""
    return score.between(MIN_SCORE, MAX_SCORE)


def clamp_score(score: Column) -> Column:
    """Clamp a score to the valid range and truncate it to an integer. Nulls are preserved."""
    return (
        when(score < MIN_SCORE, MIN_SCORE)
        .when(score > MAX_SCORE, MAX_SCORE)
        .otherwise(score)
        .cast("int")
    )


def risk_band(score: Column) -> Column:
    """Map a score to the ``low``, ``medium`` or ``high`` risk band, or null if the score is null."""
    return (
        when(score < MEDIUM_RISK_FROM, "high")
        .when(score < LOW_RISK_FROM, "medium")
        .when(score >= LOW_RISK_FROM, "low")
    )


def granted_amount(
    decision: Column, requested_amount: Column, factor: Column | float
) -> Column:
    """Return the granted amount in whole currency units: 0 if rejected, else null if it does not fit in a long."""
    scaled_amount = requested_amount * factor
    truncated_amount = when(
        (scaled_amount >= -(2.0**63)) & (scaled_amount < 2.0**63),
        scaled_amount.try_cast("long"),
    )
    return when(decision == "rejected", 0).otherwise(truncated_amount)


def is_review_mandatory(decision: Column, risk_level: Column) -> Column:
    """Return whether an application requires manual review. Never null."""
    return decision.eqNullSafe("manual_review") | risk_level.eqNullSafe("high")


def review_required(decision: Column, risk_level: Column, flag: Column) -> Column:
    """Return true if a review is mandatory, otherwise the existing review flag."""
    return is_review_mandatory(decision, risk_level) | flag


def is_answered(call_status: Column) -> Column:
    """Return whether a call was answered. Never null."""
    return call_status.eqNullSafe("answered")


def normalize_call_response(call_status: Column, response: Column) -> Column:
    """Return the client's response for answered calls and ``no_answer`` for all others."""
    return when(is_answered(call_status), response).otherwise("no_answer")


def follow_up_required(call_status: Column, response: Column, flag: Column) -> Column:
    """Derive the follow-up flag from the response for answered calls; otherwise keep the existing flag."""
    needs_follow_up = coalesce(response.isin(*FOLLOW_UP_RESPONSES), lit(False))
    return when(is_answered(call_status), needs_follow_up).otherwise(flag)


def reached_interested_client(call_status: Column, response: Column) -> Column:
    """Return whether a call was answered by an interested client. Never null."""
    return is_answered(call_status) & response.eqNullSafe("interested")
