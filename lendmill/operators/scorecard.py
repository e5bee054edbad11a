"""Measure how well credit scores and other features separate approved from rejected applications.

Both reports first aggregate decision counts per score or bin, so later steps process only a few rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    greatest,
    lit,
    ln,
    map_from_arrays,
    nanvl,
    try_divide,
    when,
)

from lendmill import schemas
from lendmill.functions import rules
from lendmill.operators.applications import filter_valid_event_times

# Lower bounds of the requested amount bins, and the width of the credit score bins.
AMOUNT_BINS = (0, 1_000, 3_000, 10_000, 30_000, 100_000, 300_000)
SCORE_BIN_WIDTH = 50

# Additive smoothing keeps the weight of evidence finite for bins with only approvals or only rejections.
_SMOOTHING = 0.5


def compute_score_discrimination(applications: DataFrame) -> DataFrame:
    """Measure how well the credit score ranks approvals above rejections, per product and month.

    ``auc`` is the probability that an approval scores higher than a rejection, with ties counting half, and
    ``gini`` rescales it to [-1, 1]. ``ks`` is the Kolmogorov-Smirnov statistic of the two score distributions.
    All three are null unless the group has both approvals and rejections.
    """
    keys = ("product_type", "event_month")
    score_counts = _count_final_decisions(
        filter_valid_event_times(
            applications.filter(rules.is_score_in_range(col("credit_score")))
        ),
        *keys,
        "credit_score",
    )
    group_window = Window.partitionBy(*keys)

    def compute_cumulative_share(count_column: str) -> Column:
        return try_divide(
            F.sum(count_column).over(group_window.orderBy("credit_score")),
            F.sum(count_column).over(group_window),
        )

    rejected_below = (
        F.sum("rejected_count").over(group_window.orderBy("credit_score"))
        - col("rejected_count") / 2
    )
    curve = score_counts.withColumns(
        {
            "wins": col("approved_count") * rejected_below,
            "gap": F.abs(
                compute_cumulative_share("approved_count")
                - compute_cumulative_share("rejected_count")
            ),
        }
    )
    auc = try_divide(
        F.sum("wins"), F.sum("approved_count").cast("double") * F.sum("rejected_count")
    )
    return curve.groupBy(*keys).agg(
        F.sum("approved_count").alias("approved_count"),
        F.sum("rejected_count").alias("rejected_count"),
        auc.alias("auc"),
        (2 * auc - 1).alias("gini"),
        F.max("gap").alias("ks"),
    )


def compute_weights_of_evidence(applications: DataFrame) -> DataFrame:
    """Compute the weight of evidence (WoE) per bin and the ``information_value`` per feature (``trait``).

    WoE is the natural log of a bin's share of approvals divided by its share of rejections. Numeric bins are
    labelled by their lower bound; missing and out-of-range values go into the null bin.
    """
    features = _binned_features()
    feature_bins = explode(
        map_from_arrays(lit(list(features)), array(*features.values()))
    ).alias("trait", "bin")
    bin_counts = _count_final_decisions(
        applications.select("decision_status", feature_bins), "trait", "bin"
    )
    feature_window = Window.partitionBy("trait")

    def compute_smoothed_share(count_column: str) -> Column:
        smoothed_count = col(count_column) + _SMOOTHING
        return smoothed_count / F.sum(smoothed_count).over(feature_window)

    approved_share = compute_smoothed_share("approved_count")
    rejected_share = compute_smoothed_share("rejected_count")
    bin_weights = bin_counts.withColumns(
        {
            "weight": ln(approved_share / rejected_share),
            "surplus": approved_share - rejected_share,
        }
    )
    information_value = F.sum(col("surplus") * col("weight")).over(feature_window)
    return bin_weights.withColumn("information_value", information_value).drop(
        "surplus"
    )


def _count_final_decisions(applications: DataFrame, *keys: str) -> DataFrame:
    status = col("decision_status")
    counts = (
        count_if(status == decision).alias(f"{decision}_count")
        for decision in schemas.FINAL_DECISIONS
    )
    return (
        applications.filter(status.isin(*schemas.FINAL_DECISIONS))
        .groupBy(*keys)
        .agg(*counts)
    )


def _binned_features() -> dict[str, Column]:
    score = col("credit_score")
    amount = nanvl("requested_amount", lit(None))
    binned = {
        "credit_score": when(
            rules.is_score_in_range(score), score - score % SCORE_BIN_WIDTH
        ),
        "requested_amount": greatest(
            *(when(amount >= lower_bound, lower_bound) for lower_bound in AMOUNT_BINS)
        ),
        **{
            name: col(name)
            for name in ("term_months", "product_type", "channel", "region_code")
        },
    }
    return {name: value.cast("string") for name, value in binned.items()}
