"""Jobs for training models on historical data and batch scoring tables with saved models.

Each model is saved in a subdirectory named after its model type, alongside any tables it needs for scoring.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from lendmill import storage
from lendmill.models import predictions
from lendmill.operators import campaigns, events
from lendmill.sources import datasets

SCORED = "scored"
_CLIENT_RECORDS = "client_records"


class ModelSpec(NamedTuple):
    """Training and scoring functions for a model type. Both also receive the model directory."""

    train: Callable[[DataFrame, str], PipelineModel]
    score: Callable[[PipelineModel, DataFrame, str], DataFrame]


def _train_call_interest(calls: DataFrame, folder: str) -> PipelineModel:
    labeled_df = predictions.label_calls(calls)
    client_history_df = datasets.write_parquet(
        predictions.aggregate_client_history(labeled_df), folder, _CLIENT_RECORDS
    )
    return predictions.train_call_interest(labeled_df, client_history_df)


def _score_call_interest(
    model: PipelineModel, planned: DataFrame, folder: str
) -> DataFrame:
    client_history_df = datasets.read_dataset(
        planned.sparkSession, storage.join_path(folder, _CLIENT_RECORDS)
    )
    return predictions.score_call_interest(
        model, campaigns.with_valid_call_time(planned), client_history_df
    )


# Inputs: applications (approval, processing-time), the message log (review-outcome, which scores
# only open reviews) and calls (call-interest).
MODEL_SPECS = {
    "approval": ModelSpec(
        lambda df, _: predictions.train_approval(predictions.decided_applications(df)),
        lambda model, df, _: predictions.score_approval(model, df),
    ),
    "processing-time": ModelSpec(
        lambda df, _: predictions.train_processing_time(
            predictions.filter_valid_processing_times(df)
        ),
        lambda model, df, _: predictions.score_processing_time(model, df),
    ),
    "review-outcome": ModelSpec(
        lambda df, _: predictions.train_review_outcome(
            predictions.finished_reviews(events.parse(df))
        ),
        lambda model, df, _: predictions.score_review_outcome(
            model, predictions.open_reviews(events.parse(df))
        ),
    ),
    "call-interest": ModelSpec(_train_call_interest, _score_call_interest),
}


def train(model_type: str, history_df: DataFrame, folder: str) -> None:
    """Train and save a ``MODEL_SPECS`` model on the labeled rows of ``history_df``. Never overwrites a saved model."""
    model_path = storage.join_path(folder, model_type)
    if storage.exists(history_df.sparkSession, model_path):
        raise FileExistsError(
            f"{model_path} exists; save each model in a folder of its own"
        )
    MODEL_SPECS[model_type].train(history_df, folder).save(model_path)


def score(
    spark: SparkSession,
    model_type: str,
    source_path: str,
    folder: str,
    output_path: str,
) -> DataFrame:
    """Score the table at ``source_path``, overwrite the predictions under ``output_path``, and return them."""
    model_path = storage.join_path(folder, model_type)
    if not storage.exists(spark, model_path):
        raise FileNotFoundError(f"There is no {model_type} model in {folder}")
    storage.require_disjoint_paths(
        spark, source_path, storage.join_path(output_path, SCORED)
    )
    scored_df = MODEL_SPECS[model_type].score(
        PipelineModel.load(model_path),
        datasets.read_dataset(spark, source_path),
        folder,
    )
    return datasets.write_parquet(scored_df, output_path, SCORED)
