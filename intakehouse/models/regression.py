"""Regression models fitted with Spark ML and applied as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intakehouse.sources.scratch import materialize

# Minimal regularisation to keep coefficients finite with constant features or perfect separation.
_REG_PARAM = 1e-4


def features_when(condition: Column, *values: Column) -> list[Column]:
    """Return intercept and slope features that apply only where the condition holds.

    This lets each missing-value pattern have its own linear fit, without imputation.
    """
    return [F.when(condition, value) for value in (F.lit(1), *values)]


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression on labelled examples and return the positive-class probability.

    Null features are treated as 0. Identical examples are first aggregated into weighted rows, so
    with coarse features the optimiser iterates over a table that barely grows with the input.
    """
    vector = _feature_vector(features)
    weighted_examples = materialize(
        examples.filter(label.isNotNull())
        .groupBy(vector.alias("features"), label.cast("double").alias("label"))
        .count()
    )
    class_counts = dict(weighted_examples.groupBy("label").sum("count").collect())
    if len(class_counts) < 2:
        return F.lit((class_counts.get(1, 0) + 1) / (sum(class_counts.values()) + 2))
    estimator = LogisticRegression(weightCol="count", regParam=_REG_PARAM, tol=1e-5)
    model = estimator.fit(
        weighted_examples.withColumn("features", array_to_vector("features"))
    )
    return 1 / (1 + F.exp(-_linear_predictor(model, vector)))


def fit_linear_regression(
    examples: DataFrame, features: Sequence[Column], target: Column
) -> Column:
    """Fit a least-squares regression in one pass and return the prediction column.

    Null features are treated as 0. At least one example must have a non-null target.
    """
    vector = _feature_vector(features)
    training = examples.filter(target.isNotNull()).select(
        array_to_vector(vector).alias("features"), target.cast("double").alias("label")
    )
    return _linear_predictor(
        LinearRegression(solver="normal", regParam=_REG_PARAM).fit(training), vector
    )


def _feature_vector(features: Sequence[Column]) -> Column:
    return F.array(
        *(F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features)
    )


def _linear_predictor(model, vector: Column) -> Column:
    terms = (
        vector[index] * float(weight) for index, weight in enumerate(model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))
