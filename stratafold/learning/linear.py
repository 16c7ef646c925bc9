"""Regularized linear corrections to a baseline, returned as plain column expressions.

Every model starts from a baseline that is reasonable without training, and a prior shrinks each
coefficient towards 0. The same fit works at any data size: with no history it returns the
baseline, and with more history the data outweighs the prior. Scoring runs in Spark-generated code.
"""

import sys
from collections.abc import Mapping

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    expr,
    forall,
    greatest,
    least,
    lit,
    when,
)

# Maps each feature's SQL expression to the prior standard deviation of its coefficient.
Features = Mapping[str, float]

_IRLS_ITERATIONS = 3

# Spark sorts NaN above infinity, so a single comparison with this value excludes both.
_MAX_FINITE_FLOAT = sys.float_info.max


def fit_logistic_regression(
    train_df: DataFrame, baseline: str, features: Features, weight: str = "1"
) -> Column:
    """Fit a logistic regression offset by the `baseline` log odds and return P(`label` = 1)."""
    examples = _build_training_examples(
        train_df, features, col("label"), expr(baseline), expr(weight)
    )
    # At p = 0.5, an example has a quarter of the Fisher information of a unit-variance observation.
    prior = _build_prior_examples(train_df, features, label=0.5, weight=4)
    log_odds = expr(baseline) + _fit_linear_correction(
        examples.union(prior), features, "binomial"
    )
    # Clamp the log odds so the result stays strictly between 0 and 1 in floating point.
    return 1 / (1 + exp(-greatest(lit(-30), least(lit(30), log_odds))))


def fit_huber_regression(
    train_df: DataFrame, baseline: str, features: Features, noise: str
) -> Column:
    """Fit a Huber regression on top of `baseline` and predict a finite, non-negative `label`.

    `noise` is a row's typical error. The influence of a residual is capped at twice that value, so
    an outlier label cannot dominate the fit.
    """
    prediction = expr(baseline)
    target = expr(f"label - ({baseline})")
    scale = expr(noise)
    prior = _build_prior_examples(train_df, features, label=0, weight=1)
    for _ in range(_IRLS_ITERATIONS):
        weight = 1 / scale / greatest(scale, F.abs(col("label") - prediction) / 2)
        examples = _build_training_examples(train_df, features, target, lit(0), weight)
        prediction = expr(baseline) + _fit_linear_correction(
            examples.union(prior), features, "gaussian"
        )
    return when(prediction.between(0, _MAX_FINITE_FLOAT), prediction).otherwise(0.0)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) <= _MAX_FINITE_FLOAT, value)


def _build_training_examples(
    df: DataFrame, features: Features, label: Column, offset: Column, weight: Column
) -> DataFrame:
    feature_array = array(*map(expr, features)).cast("array<double>")
    examples = df.select(
        feature_array, *(column.cast("double") for column in (label, offset, weight))
    )
    all_values = expr("concat(features, array(label, offset, weight))")
    return examples.toDF("features", "label", "offset", "weight").where(
        forall(all_values, lambda x: finite_or_null(x).isNotNull())
    )


def _build_prior_examples(
    train_df: DataFrame, features: Features, label: float, weight: float
) -> DataFrame:
    """Build one pseudo-observation per feature that shrinks its coefficient towards 0."""
    values = (
        f"if(id = {i}, 1 / {prior_std}D, 0D)"
        for i, prior_std in enumerate(features.values())
    )
    return train_df.sparkSession.range(0, len(features), 1, 1).selectExpr(
        f"array({', '.join(values)})", f"{label}D", "0D", f"{weight}D"
    )


def _fit_linear_correction(
    examples: DataFrame, features: Features, family: str
) -> Column:
    estimator = GeneralizedLinearRegression(
        family=family,
        fitIntercept=False,
        weightCol="weight",
        offsetCol="offset",
        tol=1e-3,
    )
    model = estimator.fit(examples.withColumn("features", array_to_vector("features")))
    terms = zip(model.coefficients.tolist(), features, strict=True)
    return expr(" + ".join(f"{coef!r}D * ({feature})" for coef, feature in terms))
