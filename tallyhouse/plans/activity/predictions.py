"""Models trained on activity history: churn risk and engagement segments."""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_size,
    bit_count,
    broadcast,
    col,
    count,
    datediff,
    exists,
    exp,
    explode,
    expr,
    lit,
    log,
    log1p,
    transform,
    zip_with,
)

from tallyhouse.functions.bits import dates_to_mask, mask_to_flags
from tallyhouse.operators.datelists import datelists
from tallyhouse.operators.learning import fit_logistic_regression
from tallyhouse.plans.activity.model import (
    LAST_DAY,
    USER_DATELIST_MODEL,
    read_user_hits,
)
from tallyhouse.runtime.scratch import materialize, materialize_and_measure

HISTORY_DAYS = 28
HORIZON_DAYS = 7
# Days between each training cutoff and the scoring date; each must be at least HORIZON_DAYS.
TRAINING_LAGS = (7, 10, 14)
# The features are highly correlated, so regularize with a penalty worth this many extra examples.
REGULARIZATION_STRENGTH = 5


def user_churn_model(
    spark: SparkSession,
    data_dir: str,
    as_of: date = LAST_DAY,
    training_lags: Sequence[int] = TRAINING_LAGS,
) -> DataFrame:
    """Predict the next week's churn probability for each user active in the last 28 days.

    ``training_lags`` sets the training cutoffs, in days before ``as_of``. Each lag must be at least
    a week, so that its labels are known by ``as_of``. ``churned`` is the actual outcome (no
    activity in the week after ``as_of``) and is for evaluation only.
    """
    if min(training_lags) < HORIZON_DAYS:
        raise ValueError(f"every training lag must be at least {HORIZON_DAYS} days")
    first_day = as_of - timedelta(days=max(training_lags) + HISTORY_DAYS - 1)
    last_day = as_of + timedelta(days=HORIZON_DAYS)
    user_datelists = materialize(
        datelists(
            read_user_hits(spark, data_dir), USER_DATELIST_MODEL, first_day, last_day
        )
    )
    features = _churn_features()
    training_examples = _build_churn_examples(
        user_datelists, [as_of - timedelta(days=lag) for lag in training_lags]
    )
    churn_probability = fit_logistic_regression(
        training_examples.withColumns(features),
        list(features),
        "churned",
        REGULARIZATION_STRENGTH,
    )
    return (
        _build_churn_examples(user_datelists, [as_of])
        .withColumns(features)
        .select(
            "user_id",
            "active_days",
            "churned",
            churn_probability.alias("churn_probability"),
        )
    )


def user_activity_segments(
    spark: SparkSession,
    data_dir: str,
    as_of: date = LAST_DAY,
    days: int = 31,
    segments: int = 5,
    max_passes: int = 60,
) -> DataFrame:
    """Cluster users with k-means by their daily activity over the last ``days`` days.

    ``distance`` is the squared distance from a user's pattern to their segment's centroid. Users
    with the same pattern are grouped into one weighted point to avoid redundant work. Warns if the
    fit has not converged after ``max_passes`` iterations.
    """
    first_day = as_of - timedelta(days=days - 1)
    user_datelists = datelists(
        read_user_hits(spark, data_dir), USER_DATELIST_MODEL, first_day, as_of
    )
    mask = dates_to_mask(col(USER_DATELIST_MODEL.dates), lit(as_of), days)
    user_masks = materialize(user_datelists.select("user_id", mask.alias("mask")))
    patterns, metrics = materialize_and_measure(
        user_masks.groupBy("mask")
        .agg(count("*").alias("users"))
        .orderBy("mask")
        .withColumn("pattern", mask_to_flags(col("mask"), days)),
        patterns=count("*"),
    )
    active_days = bit_count("mask").alias("active_days")
    if metrics["patterns"] < 2:
        single_segment_cols = {"segment": lit(0), "distance": lit(0.0)}
        return user_masks.select("user_id", active_days).withColumns(
            single_segment_cols
        )

    # Random initialization on distinct points guarantees k centroids; the default mode does not.
    kmeans = KMeans(
        k=min(segments, metrics["patterns"]),
        initMode="random",
        seed=1,
        maxIter=max_passes,
        tol=0.01,
        weightCol="users",
        predictionCol="segment",
    )
    points = patterns.withColumn("features", array_to_vector("pattern"))
    model = kmeans.fit(points)
    if model.summary.numIter >= max_passes:
        warnings.warn(
            f"the segments have not settled after {max_passes} passes", stacklevel=2
        )
    assignments = model.transform(points)
    day_means = (
        expr(f"sum(pattern[{day}] * users) / sum(users)") for day in range(days)
    )
    centroids = assignments.groupBy("segment").agg(array(*day_means).alias("mean"))
    squared_diffs = zip_with("pattern", "mean", lambda x, mean: (x - mean) * (x - mean))
    mask_segments = assignments.join(broadcast(centroids), "segment").select(
        "mask",
        "segment",
        aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x).alias("distance"),
    )
    return user_masks.join(mask_segments, "mask").select(
        "user_id", active_days, "segment", "distance"
    )


def _build_churn_examples(
    user_datelists: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Return visit ``ages`` in days and the churn label per cutoff and recently active user."""
    all_ages = transform(USER_DATELIST_MODEL.dates, lambda day: datediff("cutoff", day))
    return (
        user_datelists.withColumn("cutoff", explode(lit(list(cutoffs))))
        .withColumn("ages", all_ages)
        .select(
            "user_id",
            F.filter("ages", lambda age: age.between(0, HISTORY_DAYS - 1)).alias(
                "ages"
            ),
            (~exists("ages", lambda age: age.between(-HORIZON_DAYS, -1))).alias(
                "churned"
            ),
        )
        .withColumn("active_days", array_size("ages"))
        .filter("active_days > 0")
    )


def _churn_features() -> dict[str, Column]:
    decayed_visits = aggregate("ages", lit(0.0), lambda acc, age: acc + exp(-age / 7))
    idle_days = array_min("ages")
    tenure_days = array_max("ages") + 1
    return {
        "frequency": log("active_days"),
        "recent_frequency": log1p(decayed_visits),
        "idle_time": log1p(idle_days),
        "tenure": log(tenure_days),
        "missed_visits": log1p(
            idle_days * (col("active_days") - 1) / (tenure_days - idle_days + 3)
        ),
    }
