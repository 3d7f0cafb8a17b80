"""Classifiers that predict a post's flags from its title, domain and subreddit."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtide.functions.text import terms
from feedtide.operators.metrics import FLAG_FIELDS
from feedtide.session import run_concurrently

FEATURE_FIELDS = ("title", "domain", "subreddit")
# Feature hashing keeps the model size fixed regardless of vocabulary size.
HASHED_FEATURES = 1 << 16
# Precision of the Gaussian prior on each weight (L2 regularization). Its effect weakens as the training set grows.
PRIOR_PRECISION = 5.0
MAX_ITERATIONS = 30


def with_features(posts: DataFrame) -> DataFrame:
    """Replace the ``FEATURE_FIELDS`` columns with the hashed ``features`` vector used for training and scoring."""
    source_tokens = F.array(
        F.concat(F.lit("domain "), F.lower("domain")),
        F.concat(F.lit("community "), "subreddit"),
    )
    tokens = F.concat(
        F.coalesce(terms("title"), F.array()), F.array_compact(source_tokens)
    )
    hasher = HashingTF(
        inputCol="clues", outputCol="features", numFeatures=HASHED_FEATURES, binary=True
    )
    return hasher.transform(posts.withColumn("clues", tokens)).drop(
        "clues", *FEATURE_FIELDS
    )


def train_flag_models(
    posts: DataFrame, path: str
) -> dict[str, LogisticRegressionModel]:
    """Fit a logistic regression per flag on the posts where it is non-null, and save the models under ``path``.

    One empty example per class is added (Laplace smoothing), so a flag that is always null or
    never true still gets a usable model.
    """
    pseudo_examples = posts.sparkSession.range(0, 2, 1, 1).withColumns(
        dict.fromkeys(FEATURE_FIELDS, F.lit(None).cast("string"))
    )
    pseudo_examples = with_features(pseudo_examples).select(
        "features", F.col("id").cast("double")
    )

    def train(flag: str) -> LogisticRegressionModel:
        examples = (
            posts.dropna(subset=flag)
            .select("features", F.col(flag).cast("double").alias("label"))
            .union(pseudo_examples)
        )
        estimator = LogisticRegression(
            regParam=PRIOR_PRECISION / examples.count(),
            standardization=False,
            maxIter=MAX_ITERATIONS,
            tol=1e-4,
        )
        model = estimator.fit(examples)
        model.save(f"{path}/{flag}")
        return model

    models = run_concurrently(
        posts.sparkSession, [partial(train, flag) for flag in FLAG_FIELDS]
    )
    return dict(zip(FLAG_FIELDS, models, strict=True))


def load_flag_models(path: str) -> dict[str, LogisticRegressionModel]:
    """Load the models saved by ``train_flag_models``."""
    return {
        flag: LogisticRegressionModel.load(f"{path}/{flag}") for flag in FLAG_FIELDS
    }


def score_flags(
    posts: DataFrame, models: Mapping[str, LogisticRegressionModel]
) -> DataFrame:
    """Return one row per post and ``flag`` with its ``actual`` value and predicted ``probability`` of being true."""
    for flag, model in models.items():
        output_params = {
            model.probabilityCol: f"{flag}_chances",
            model.rawPredictionCol: "",
            model.predictionCol: "",
        }
        posts = model.transform(posts, output_params)
    scores = (
        F.struct(
            F.lit(flag).alias("flag"),
            F.col(flag).alias("actual"),
            vector_to_array(F.col(f"{flag}_chances"))[1].alias("probability"),
        )
        for flag in models
    )
    return posts.select("id", F.inline(F.array(*scores)))
