"""Between column expressions and MLlib.

MLlib fits the models, and they are then applied as plain column expressions. Scoring so stays in
generated code, and no model object has to be shipped to the executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FEATURES_COLUMN = "feature_values"


def log_scale(amount: Column | str) -> Column:
    """``ln(1 + amount)``, so that one giant does not set the scale; 0 if negative or missing."""
    return F.log1p(F.greatest(amount, F.lit(0)))


def with_features(rows: DataFrame, features: Iterable[Column]) -> DataFrame:
    """Add the features, with 0 for a missing one, for the functions below to read."""
    filled = [F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features]
    return rows.withColumn(_FEATURES_COLUMN, F.array(*filled))


def build_training_set(rows: DataFrame, label: Column | None = None) -> DataFrame:
    """The ``features`` vector and the ``label``, if any, as MLlib's estimators take them."""
    labels = [] if label is None else [label.cast("double").alias("label")]
    return rows.select(
        array_to_vector(F.col(_FEATURES_COLUMN)).alias("features"), *labels
    )


def linear_score(weights: Iterable[float], intercept: float) -> Column:
    """The weighted sum of the features."""
    features = F.col(_FEATURES_COLUMN)
    terms = (features[at] * float(weight) for at, weight in enumerate(weights))
    return sum(terms, F.lit(float(intercept)))


def argmax(scores: Sequence[Column]) -> Column:
    """The position, from 0, of the greatest score."""
    ranked = [
        F.struct(each.alias("score"), F.lit(n).alias("n"))
        for n, each in enumerate(scores)
    ]
    return F.array_max(F.array(*ranked))["n"]
