"""Helpers for fitting and applying MLlib linear models to the ``signals`` feature array."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit


def to_training_data(examples: DataFrame) -> DataFrame:
    """Convert ``signals`` and ``label`` to the feature vector and label that MLlib expects."""
    features = array_to_vector(col("signals")).alias("features")
    return examples.select(features, col("label").cast("double"))


def linear_score(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Return the dot product of the model's coefficients and ``signals``, plus the intercept.

    Unlike ``model.transform``, this runs in generated code and does not ship the model to tasks.
    """
    features = col("signals")
    terms = (
        weight * features[i]
        for i, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return sum(terms, lit(model.intercept))
