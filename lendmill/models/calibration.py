"""Isotonic calibration of credit scores to non-decreasing approval probabilities."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.types import StructType

from lendmill import schemas
from lendmill.functions import rules


def calibrate_scores(applications: DataFrame) -> DataFrame:
    """Return the decision count, approval count and isotonic ``fitted_rate`` per product and score.

    Rows are pre-aggregated by score, so each product is fitted on at most 551 points.
    """

    def pool_adjacent_violators(score_counts: pd.DataFrame) -> pd.DataFrame:
        score_counts = score_counts.sort_values("credit_score")
        pools: list[tuple[int, int, int]] = []
        for approved, decided in zip(
            score_counts["approved_count"].tolist(),
            score_counts["decided_count"].tolist(),
        ):
            pool_size = 1
            while pools and pools[-1][0] * decided > approved * pools[-1][1]:
                approved, decided, pool_size = map(
                    sum, zip(pools.pop(), (approved, decided, pool_size))
                )
            pools.append((approved, decided, pool_size))
        rates = [
            approved / decided
            for approved, decided, pool_size in pools
            for _ in range(pool_size)
        ]
        return score_counts.assign(fitted_rate=rates)

    status = col("decision_status")
    counts = (
        applications.where(
            rules.is_score_in_range(col("credit_score"))
            & status.isin(*schemas.FINAL_DECISIONS)
        )
        .groupBy("product_type", "credit_score")
        .agg(
            count("*").alias("decided_count"),
            count_if(status == "approved").alias("approved_count"),
        )
    )
    output_schema = StructType(list(counts.schema)).add("fitted_rate", "double")
    return counts.groupBy("product_type").applyInPandas(
        pool_adjacent_violators, output_schema
    )
