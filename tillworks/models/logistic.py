"""Logistic regression on named feature expressions, trained with Spark ML and scored as a column expression."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, greatest, lit, log1p, when

from tillworks.sources.scratch import ScratchSpace

# Weights are rounded to this many decimals so that floating-point noise from task completion order
# during training does not affect the scores.
WEIGHT_DECIMALS = 6


@dataclass(frozen=True)
class LogisticModel:
    intercept: float
    weights: Mapping[str, float]

    def probability(self, features: Mapping[str, Column]) -> Column:
        """Return the positive-class probability. ``features`` must match those used in training."""
        margin = sum(
            (features[name] * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )
        return 1 / (1 + exp(-margin))


def fit_logistic(
    examples: DataFrame, features: Mapping[str, Column], is_positive: Column
) -> LogisticModel:
    """Fit a model on all examples. Features must be finite, non-null doubles, and the label must be non-null.

    If either class has no examples, return an intercept-only model that predicts the smoothed base rate.
    """
    with ScratchSpace(examples.sparkSession) as scratch:
        training_df = scratch.keep(
            examples.select(
                array(*features.values()).alias("features"),
                is_positive.cast("double").alias("label"),
            )
        )
        positives, negatives = training_df.selectExpr(
            "count_if(label = 1)", "count_if(label = 0)"
        ).first()
        if not positives or not negatives:
            return LogisticModel(math.log((positives + 1) / (negatives + 1)), {})

        # This L2 penalty is a standard normal prior on the standardized weights, so it weakens as the data grows.
        estimator = LogisticRegression(regParam=1 / (positives + negatives), tol=1e-5)
        model = estimator.fit(
            training_df.withColumn("features", array_to_vector("features"))
        )
    weights = (
        round(float(weight), WEIGHT_DECIMALS) for weight in model.coefficients.toArray()
    )
    return LogisticModel(
        round(model.intercept, WEIGHT_DECIMALS), dict(zip(features, weights))
    )


def flag(condition: Column) -> Column:
    """Return an indicator feature: 1 if the condition is true, 0 if it is false or null."""
    return when(condition, 1.0).otherwise(0.0)


def log_scale(value: Column | str) -> Column:
    """Apply ``log1p`` to a long-tailed count or amount, treating null and negative values as 0."""
    return log1p(greatest(value, lit(0)).cast("double"))
