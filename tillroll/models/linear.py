"""Linear and logistic models, fitted by Spark ML and applied as plain column expressions."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit

# Features are logs or square roots of similar scale, so one small ridge penalty suits them all.
REG_PARAM = 0.002


@dataclass(frozen=True)
class LinearModel:
    """A fitted model with an intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    def score(self) -> Column:
        """Return the intercept plus the weighted sum of the features."""
        terms = (col(name) * weight for name, weight in self.weights.items())
        return sum(terms, lit(self.intercept))

    def probability(self) -> Column:
        """Convert the score of a logistic model to a probability."""
        return 1 / (1 + exp(-self.score()))


def fit_linear(
    examples: DataFrame, features: Sequence[str], label: Column
) -> LinearModel:
    """Fit a least-squares regression, or a constant model if the labels do not vary."""
    return _fit(examples, features, label, "gaussian")


def fit_logistic(
    examples: DataFrame, features: Sequence[str], label: Column
) -> LinearModel:
    """Fit a logistic regression, or a smoothed constant model if either class is missing."""
    return _fit(examples, features, label, "binomial")


def _fit(
    examples: DataFrame, features: Sequence[str], label: Column, family: str
) -> LinearModel:
    labelled = examples.select(*features, label.cast("double").alias("label"))
    count, min_label, max_label = labelled.agg(
        F.count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        intercept = min_label or 0.0
        if family == "binomial":
            intercept = math.log(
                (intercept * count + 1) / ((1 - intercept) * count + 1)
            )
        return LinearModel(intercept, {})

    # Iteratively reweighted least squares needs a few passes, while gradient methods need dozens.
    estimator = GeneralizedLinearRegression(family=family, regParam=REG_PARAM, tol=1e-3)
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        labelled
    )
    model = estimator.fit(vectors)
    return LinearModel(
        model.intercept, dict(zip(features, map(float, model.coefficients)))
    )
