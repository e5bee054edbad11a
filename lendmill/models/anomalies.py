"""Anomaly scoring for applications, based on amount, term, credit score, channel and time of day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    floor,
    inline,
    lit,
    log2,
    rint,
    signum,
    struct,
    to_json,
    when,
    zeroifnull,
)

from lendmill.functions import rules, times
from lendmill.operators.applications import get_latest_versions
from lendmill.operators.ordered import with_running_aggregates_by_block
from lendmill.operators.skew import look_up
from lendmill.scratch import materialize

# Each feature's probability is conditioned on its context features. For example, a long term is normal for a
# large mortgage but anomalous for a small purchase, and a night-time application is anomalous for a branch.
_FEATURE_CONTEXTS = {
    "amount": ("product",),
    "term": ("product", "amount"),
    "score": ("amount",),
    "channel": ("product", "amount"),
    "timing": ("channel",),
}

_OUTPUT_COLUMNS = (
    "application_id",
    "customer_id",
    "event_time",
    "product_type",
    "requested_amount",
    "term_months",
    "credit_score",
    "channel",
)


def score_anomalies(applications: DataFrame) -> DataFrame:
    """Score and rank the latest version of each application, most anomalous first.

    ``anomaly_score`` is the sum of each binned feature's surprisal, in bits, given its context.
    ``main_reason`` is the feature with the highest surprisal. Applications with equal scores share a rank.
    Scores and ranks are computed once per *profile* (a combination of bins) rather than per application.
    """
    features = _binned_features()
    profile = struct(*(value.alias(name) for name, value in features.items()))
    profiled = materialize(
        get_latest_versions(applications).select(
            *_OUTPUT_COLUMNS, profile.alias("profile")
        ),
        "profiled",
    )
    profile_counts = materialize(profiled.groupBy("profile").count(), "profiles")
    ranked = materialize(
        _rank_profiles(materialize(_score_profiles(profile_counts), "scored")), "ranked"
    )
    return look_up(profiled, ranked, ["profile"]).select(
        *_OUTPUT_COLUMNS, "anomaly_score", "anomaly_rank", "main_reason"
    )


def _score_profiles(profile_counts: DataFrame) -> DataFrame:
    def feature_key(names: tuple[str, ...]) -> Column:
        return to_json(struct(*(f"profile.{name}" for name in names)))

    feature_structs = [
        struct(
            lit(feature).alias("trait"),
            feature_key(context).alias("context"),
            feature_key((feature,)).alias("value"),
        )
        for feature, context in _FEATURE_CONTEXTS.items()
    ]
    exploded = profile_counts.select(
        "profile", "count", inline(array(*feature_structs))
    )
    frequency = col("seen")
    frequencies = exploded.groupBy("trait", "context", "value").agg(
        F.sum("count").alias("seen")
    )

    def total_by(*partition_columns: str) -> Column:
        return F.sum(frequency).over(Window.partitionBy("trait", *partition_columns))

    # Leave-one-out estimate, smoothed so that sparse contexts fall back on the marginal frequency.
    probability = (frequency - 1 + total_by("value") / total_by()) / total_by("context")
    surprisals = frequencies.select(
        "trait", "context", "value", (-log2(probability)).alias("bits")
    )
    return (
        look_up(
            exploded,
            materialize(surprisals, "surprises"),
            ["trait", "context", "value"],
        )
        .groupBy("profile", "count")
        .agg(
            (F.sum(rint(col("bits") * 10_000)) / 10_000).alias("anomaly_score"),
            F.max(struct("bits", "trait"))["trait"].alias("main_reason"),
        )
    )


def _rank_profiles(scored: DataFrame) -> DataFrame:
    score = col("anomaly_score")
    # Scores have four decimal places, so a block of 0.01 bits holds at most 100 distinct scores.
    with_sort_key = scored.withColumn("rung", -score)
    block = floor(-score * 100)
    running_counts = with_running_aggregates_by_block(
        with_sort_key, [], ["rung"], {"ahead": (F.sum, col("count"))}, block
    )
    higher_score_count = F.min(zeroifnull("ahead")).over(Window.partitionBy(score))
    return running_counts.select(
        "profile", score, (higher_score_count + 1).alias("anomaly_rank"), "main_reason"
    )


def _binned_features() -> dict[str, Column]:
    """Bin amounts on a log2 scale, terms by six months, scores by 50 points and time of day by three hours."""
    amount = col("requested_amount")
    score = col("credit_score")
    return {
        "product": col("product_type"),
        "amount": signum(amount) * rint(log2(F.abs(amount) + 1)),
        "term": ceil(col("term_months") / 6),
        "score": when(~rules.is_score_in_range(score), -1).otherwise(floor(score / 50)),
        "channel": col("channel"),
        "timing": floor(times.utc_hour(times.parse_plain_time(col("event_time"))) / 3),
    }
