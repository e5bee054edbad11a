"""Generalized linear models over numeric and categorical features, allowing missing and unseen values.

Categorical values are hashed into a fixed-size vector, so every value is used regardless of cardinality and no
vocabulary has to be collected.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, greatest, least, lit, nanvl

from lendmill.operators.rows import union_all
from lendmill.scratch import cached

# The prefix for model input columns, and the names of the pipeline's internal columns.
_INPUT_PREFIX = "_input_"
_COLUMN_PARAMS = {
    "featuresCol": "_features",
    "labelCol": "_label",
    "predictionCol": "_prediction",
}
_CLASSIFIER_COLUMN_PARAMS = {"rawPredictionCol": "_odds", "probabilityCol": "_chances"}

# Each input is hashed under two names, so values that collide in one hash are still distinguished by the other.
_SLOTS, _HASHES = 1 << 15, 2

# Regularization strength, expressed as pseudo-examples with no effect. Limits overfitting on rare categories.
_SHRINKAGE_EXAMPLES = 2

# The loss has converged by this point. The optimizer's own stopping criterion would take twenty more iterations.
_MAX_ITERATIONS = 25

_MAX_DEVIATIONS = 4.0


def standardize(value: Column, center: float, scale: float) -> Column:
    """Return ``(value - center) / scale`` with outliers clipped. Null and NaN are imputed with ``center``."""
    scaled = (
        coalesce(nanvl(value.cast("double"), lit(None)), lit(center)) - center
    ) / scale
    return greatest(least(scaled, lit(_MAX_DEVIATIONS)), lit(-_MAX_DEVIATIONS))


def with_features(
    df: DataFrame, numeric: Sequence[Column], categorical: Mapping[str, Column]
) -> DataFrame:
    """Add the input columns used by ``fit`` and ``predict``. Null is treated as a separate category."""
    encoded = {
        name: concat_ws("=", lit(name), value.cast("string"))
        for name, value in categorical.items()
    }
    inputs = {**dict(enumerate(numeric)), **encoded}
    return df.withColumns(
        {
            f"{_INPUT_PREFIX}{name}_{i}": value
            for name, value in inputs.items()
            for i in range(_HASHES)
        }
    )


def fit(features: DataFrame, label: Column, family: str) -> PipelineModel:
    """Fit a ``binomial`` (logistic) or ``gaussian`` (linear) regression model of ``label``."""
    labeled = features.select(
        *_get_input_columns(features), label.cast("double").alias("_label")
    )
    # Add featureless examples with labels 0 and 1, so fitting succeeds even on empty or single-class data.
    pseudo_examples = features.sparkSession.range(0, 2, 1, 1).selectExpr(
        "double(id) AS _label"
    )
    with cached(union_all([labeled, pseudo_examples])) as training_data:
        reg_param = _HASHES * _SHRINKAGE_EXAMPLES / training_data.count()
        params = {
            "regParam": reg_param,
            "standardization": False,
            "maxIter": _MAX_ITERATIONS,
            **_COLUMN_PARAMS,
        }
        if family == "binomial":
            regression = LogisticRegression(**params, **_CLASSIFIER_COLUMN_PARAMS)
        else:
            regression = LinearRegression(**params, solver="l-bfgs")
        hasher = FeatureHasher(
            numFeatures=_SLOTS,
            inputCols=_get_input_columns(features),
            outputCol="_features",
        )
        return Pipeline(stages=[hasher, regression]).fit(training_data)


def predict(model: PipelineModel, features: DataFrame, output_column: str) -> DataFrame:
    """Add the prediction as ``output_column`` and drop the model's input and internal columns."""
    scored = model.transform(features)
    prediction = (
        vector_to_array("_chances")[1]
        if "_chances" in scored.columns
        else col("_prediction")
    )
    return scored.withColumn(output_column, prediction).drop(
        *_get_input_columns(features),
        *_COLUMN_PARAMS.values(),
        *_CLASSIFIER_COLUMN_PARAMS.values(),
    )


def _get_input_columns(features: DataFrame) -> list[str]:
    return [name for name in features.columns if name.startswith(_INPUT_PREFIX)]
