"""Linear models fitted on the cluster and returned as column expressions.

This lets scoring run as plain arithmetic inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, lit, when, zeroifnull

from tallyhouse.runtime.scratch import materialize_and_measure


def fit_logistic_regression(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    prior_strength: float = 1.0,
) -> Column:
    """Fit a logistic regression on a boolean ``label`` and return the predicted probability.

    The L2 penalty has the weight of ``prior_strength`` examples, so its effect shrinks as the data
    grows. If either class is absent, returns the Laplace-smoothed positive rate.
    """
    materialized_df, stats = materialize_and_measure(
        train_df.select(*features, col(label).cast("double").alias("label")),
        rows=count("*"),
        positives=count(when(col("label") == 1, 1)),
    )
    if not 0 < stats["positives"] < stats["rows"]:
        return lit((stats["positives"] + 1) / (stats["rows"] + 2))
    estimator = LogisticRegression(regParam=prior_strength / stats["rows"], tol=1e-5)
    model = estimator.fit(_assemble_features(materialized_df, features))
    return 1 / (1 + exp(-_weighted_sum(features, model.coefficients) - model.intercept))


def fit_ridge_regression(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    sample_weight: Column,
    prior: Column,
    prior_strength: float = 1.0,
) -> Column:
    """Fit a ridge regression that predicts ``label`` as ``prior`` plus a weighted sum of features.

    The penalty has the weight of ``prior_strength`` average examples, so the estimate stays close
    to the prior on small samples and is dominated by the data on large ones. The normal equations
    are aggregated in a single pass.
    """
    terms = [*map(col, features), col(label) - prior]
    products = [
        zeroifnull(F.sum(sample_weight * feature * term))
        for feature in terms[:-1]
        for term in terms
    ]
    row_count, *sums = train_df.agg(count("*"), *products).first()
    equations = np.reshape(sums, (len(features), -1))
    gram = equations[:, :-1]
    moments = equations[:, -1]
    regularized_gram = gram + np.diag(gram.diagonal()) * prior_strength / max(
        row_count, 1
    )
    return prior + _weighted_sum(features, np.linalg.pinv(regularized_gram) @ moments)


def _assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)


def _weighted_sum(features: Sequence[str], weights: Sequence[float]) -> Column:
    return sum(col(name) * float(weight) for name, weight in zip(features, weights))
