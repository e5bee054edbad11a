"""Queries that apply the business rules to every stored application and call, returning inputs alongside results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendmill.functions import rules
from lendmill.plans import tables

SCORE_BAND_SQL = """
    CASE WHEN credit_score >= 720 THEN 'low' WHEN credit_score >= 620 THEN 'medium'
        WHEN credit_score < 620 THEN 'high' END"""


def risk_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each application's risk band from its credit score and flag mismatches with the stored risk level.

    The band is ``low`` for 720 and above, ``medium`` for 620 to 719, ``high`` below 620 and null for a null score.
    """
    band = rules.risk_band(col("credit_score"))
    changed = ~band.eqNullSafe(col("risk_level"))
    return tables.applications(spark, data_dir).select(
        "application_id",
        "credit_score",
        "risk_level",
        band.alias("risk_band"),
        changed.alias("changed"),
    )


RISK_BAND_SQL = f"""
    SELECT application_id, credit_score, risk_level, {SCORE_BAND_SQL} AS risk_band,
        risk_band IS DISTINCT FROM risk_level AS changed
    FROM applications"""


def score_clamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp each application's credit score to the valid range.

    The range is 300 to 850. Null scores stay null.
    """
    clamped = rules.clamp_score(col("credit_score")).alias("clamped_score")
    return tables.applications(spark, data_dir).select(
        "application_id", "credit_score", clamped
    )


SCORE_CLAMP_SQL = """
    SELECT application_id, credit_score,
        CASE WHEN credit_score IS NOT NULL THEN least(850, greatest(300, credit_score)) END AS clamped_score
    FROM applications"""


def approved_amount_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount each application would be granted under each grant factor.

    Rejected applications get zero. Otherwise the result is the requested amount times the factor, truncated to an
    integer, or null if the amount is null, non-finite or out of range.
    """
    inputs = col("decision_status"), col("requested_amount")
    amounts = (
        rules.granted_amount(*inputs, factor).alias(f"amount_{factor * 100:.0f}")
        for factor in rules.GRANT_FACTORS
    )
    return tables.applications(spark, data_dir).select(
        "application_id", *inputs, *amounts
    )


APPROVED_AMOUNT_RULE_SQL = """
    SELECT application_id, decision_status, requested_amount,
        try_cast(trunc(grantable * 1.0::DOUBLE) AS BIGINT) AS amount_100,
        try_cast(trunc(grantable * 0.9::DOUBLE) AS BIGINT) AS amount_90,
        try_cast(trunc(grantable * 0.8::DOUBLE) AS BIGINT) AS amount_80,
        try_cast(trunc(grantable * 0.7::DOUBLE) AS BIGINT) AS amount_70
    FROM (SELECT *, if(decision_status = 'rejected', 0, requested_amount) AS grantable FROM applications)"""


def review_flag_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every manual-review or high-risk application as requiring an employee review.

    Other applications keep their existing flag, even if it is null.
    """
    inputs = col("decision_status"), col("risk_level"), col("employee_review_flag")
    needs_review = rules.review_required(*inputs).alias("review_required")
    return tables.applications(spark, data_dir).select(
        "application_id", *inputs, needs_review
    )


REVIEW_FLAG_RULE_SQL = """
    SELECT application_id, decision_status, risk_level, employee_review_flag,
        if(decision_status = 'manual_review' OR risk_level = 'high', true, employee_review_flag) AS review_required
    FROM applications"""


def call_response_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call's response, normalized to ``no_answer`` for unanswered calls."""
    inputs = col("call_status"), col("client_response")
    normalized_response = rules.normalize_call_response(*inputs).alias("ruled_response")
    return tables.calls(spark, data_dir).select("call_id", *inputs, normalized_response)


CALL_RESPONSE_RULE_SQL = """
    SELECT call_id, call_status, client_response,
        if(call_status = 'answered', client_response, 'no_answer') AS ruled_response
    FROM calls"""


def follow_up_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the follow-up flag of each answered call from the client's response.

    Other calls keep their existing flag, even if it is null.
    """
    inputs = col("call_status"), col("client_response"), col("follow_up_required")
    needs_follow_up = rules.follow_up_required(*inputs).alias("ruled_follow_up")
    return tables.calls(spark, data_dir).select("call_id", *inputs, needs_follow_up)


FOLLOW_UP_RULE_SQL = """
    SELECT call_id, call_status, client_response, follow_up_required,
        if(call_status = 'answered',
            coalesce(client_response IN ('interested', 'callback_requested', 'needs_more_info'), false),
            follow_up_required) AS ruled_follow_up
    FROM calls"""
