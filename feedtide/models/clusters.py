"""K-means clustering on a small set of numeric features."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.scratch import checkpoint
from feedtide.session import run_concurrently


def cluster(
    df: DataFrame, features: Sequence[Column], k: int, num_runs: int = 4
) -> DataFrame:
    """Add ``cluster_id`` by running k-means on ``features``, standardized to zero mean and unit variance.

    K-means can converge to a poor local optimum, so several seeds run concurrently. The model with
    the most non-empty clusters is selected, with ties broken by lowest training cost.
    """
    df = checkpoint(df)
    stats = df.agg(
        *(
            F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
            for col in features
        )
    )
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev, has_variance) in zip(
            features, stats.first(), strict=True
        )
        if has_variance
    ]
    if not scaled_features:
        return df.withColumn("cluster_id", F.lit(0))
    features_df = df.withColumn("features", array_to_vector(F.array(*scaled_features)))

    def fit(seed: int) -> KMeansModel:
        estimator = KMeans(
            k=k,
            seed=seed,
            initSteps=k,
            maxIter=50,
            tol=0.01,
            predictionCol="cluster_id",
        )
        return estimator.fit(features_df)

    models = run_concurrently(
        df.sparkSession, [partial(fit, seed) for seed in range(num_runs)]
    )
    best = max(
        models,
        key=lambda model: (
            sum(map(bool, model.summary.clusterSizes)),
            -model.summary.trainingCost,
        ),
    )
    return best.transform(features_df).drop("features")
