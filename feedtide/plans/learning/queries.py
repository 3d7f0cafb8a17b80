"""Queries that train a model on the archived posts and apply it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.numbers import percentage_where
from feedtide.functions.posts import is_text_post
from feedtide.functions.times import HOUR, epoch_seconds, timestamp_literal, utc_date
from feedtide.models.clusters import cluster
from feedtide.models.flags import (
    FEATURE_FIELDS,
    score_flags,
    train_flag_models,
    with_features,
)
from feedtide.models.themes import compute_theme_shares
from feedtide.models.volume import DailySeasonality, fill_missing_hours, hourly_counts
from feedtide.operators.metrics import FLAG_FIELDS, content_share_aggregates
from feedtide.scratch import checkpoint, new_scratch_path
from feedtide.sources.tables import read_posts

# Models are trained on posts before this UTC date and applied to posts on or after it.
DEFAULT_CUTOFF = date(2024, 1, 25)


def learn_content_flags(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = DEFAULT_CUTOFF,
    folder: str | None = None,
) -> DataFrame:
    """Train and save a model per flag, then score posts from the cutoff on, whose flags may be missing or wrong."""
    posts = checkpoint(
        with_features(read_posts(spark, data_dir, *FEATURE_FIELDS, *FLAG_FIELDS))
    )
    before_cutoff = F.col("arrival_ts") < timestamp_literal(epoch_seconds(cutoff))
    models = train_flag_models(
        posts.filter(before_cutoff), folder or new_scratch_path(spark, "flag-models")
    )
    return score_flags(posts.filter(~before_cutoff), models)


def forecast_hourly_posts(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = DEFAULT_CUTOFF,
    hours: int = 96,
) -> DataFrame:
    """Forecast new posts per hour from the cutoff on, alongside actual counts and an hourly mean baseline."""
    forecast_start = epoch_seconds(cutoff)
    counts = checkpoint(hourly_counts(read_posts(spark, data_dir)))
    first_hour = counts.agg(
        F.least(F.unix_seconds(F.min("hour_start")), F.lit(forecast_start))
    ).first()[0]
    model = DailySeasonality.fit(fill_missing_hours(counts, first_hour, forecast_start))
    return fill_missing_hours(
        counts, forecast_start, forecast_start + hours * HOUR
    ).select(
        "hour_start",
        F.col("posts").alias("actual_posts"),
        model.baseline("hour_start").alias("baseline"),
        model.forecast("hour_start").alias("forecast"),
    )


def cluster_communities(
    spark: SparkSession, data_dir: str, *, clusters: int = 5
) -> DataFrame:
    """Cluster communities by post volume and content mix for peer comparison."""
    profiles = (
        read_posts(spark, data_dir, "subreddit", "domain", *FLAG_FIELDS)
        .dropna(subset="subreddit")
        .groupBy("subreddit")
        .agg(
            *content_share_aggregates(),
            percentage_where(is_text_post()).alias("percentage_text"),
        )
    )
    share_features = map(
        F.col, ("percentage_18plus", "percentage_original_content", "percentage_text")
    )
    return cluster(profiles, [F.log("posts"), *share_features], clusters)


def title_topics(spark: SparkSession, data_dir: str, *, themes: int = 8) -> DataFrame:
    """Fit a topic model on titles and return each theme's share per community and day."""
    posts = read_posts(spark, data_dir, "subreddit", "title").dropna(subset="subreddit")
    return compute_theme_shares(
        posts.withColumn("day", utc_date("arrival_ts")), ["subreddit", "day"], themes
    )
