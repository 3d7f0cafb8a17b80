"""Queries over all rows of ``post_sightings``. Redelivered records are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.numbers import percentage
from feedtide.functions.times import seconds_between, utc_date
from feedtide.operators.dedup import POSITION_COLUMNS, first_seen
from feedtide.operators.frequency import summarize_frequencies
from feedtide.operators.metrics import FLAG_FIELDS, METRIC_FIELDS
from feedtide.operators.ordered import assign_balanced_blocks, runs
from feedtide.sources.tables import read_sightings


def dedup_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate posts by id, keeping the first sighting's values and adding a sighting count."""
    sightings = read_sightings(spark, data_dir, "subreddit", *METRIC_FIELDS)
    counts = sightings.groupBy("id").agg(
        F.count_distinct("partition_id", "record_offset").alias("sightings")
    )
    return (
        first_seen(sightings)
        .join(counts, "id")
        .select("id", "subreddit", *METRIC_FIELDS, *POSITION_COLUMNS, "sightings")
    )


def repeat_poll_waste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of sightings that duplicate an already known post, per community and day."""
    group_keys = ["subreddit", "day"]
    sightings = read_sightings(spark, data_dir, "subreddit").withColumn(
        "day", utc_date("arrival_ts")
    )
    new_post_counts = (
        first_seen(sightings).groupBy(*group_keys).agg(F.count("*").alias("new_posts"))
    )
    return (
        summarize_frequencies(
            sightings.dropna(subset="subreddit").distinct(), group_keys, F.array("id")
        )
        .join(new_post_counts, group_keys, "left")
        .fillna(0, "new_posts")
        .select(
            *group_keys,
            F.col("total").alias("sightings"),
            "new_posts",
            percentage(F.col("total") - F.col("new_posts"), F.col("total")).alias(
                "repeat_percentage"
            ),
            F.col("winner").alias("most_seen_id"),
            F.col("occurrences").alias("most_seen_count"),
        )
    )


def post_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each post, capturing removed titles, deleted authors and changed flags."""
    tracked_cols = ["title", "author", *FLAG_FIELDS]
    sightings = read_sightings(spark, data_dir, *tracked_cols)
    blocks = assign_balanced_blocks(
        sightings.distinct(), ["id"], POSITION_COLUMNS, like=sightings
    )
    return runs(blocks, ["id"], POSITION_COLUMNS, tracked_cols).select(
        "id",
        F.col("run").cast("int").alias("version"),
        *tracked_cols,
        F.col("first.arrival_ts").alias("valid_from"),
        F.col("following.arrival_ts").alias("valid_to"),
        F.col("length").alias("sightings"),
    )


def engagement_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean score and comment growth between posts' first and last sightings, per community and day."""
    engagement_cols = ("score", "num_comments")
    first_and_last = (
        read_sightings(spark, data_dir, "subreddit", *engagement_cols)
        .groupBy("id")
        .agg(
            F.min(F.struct(*POSITION_COLUMNS, "subreddit", *engagement_cols)).alias(
                "first"
            ),
            F.max(F.struct(*POSITION_COLUMNS, *engagement_cols)).alias("last"),
        )
    )
    observed_seconds = seconds_between("first.arrival_ts", "last.arrival_ts")
    score_gain, comment_gain = (
        F.col("last")[name].cast("double") - F.col("first")[name]
        for name in engagement_cols
    )
    metric_exprs = {
        "mean_seconds_watched": observed_seconds,
        "mean_score_gain": score_gain,
        "mean_comment_gain": comment_gain,
    }
    return (
        first_and_last.filter(F.col("first.subreddit").isNotNull())
        .groupBy("first.subreddit", utc_date("first.arrival_ts").alias("day"))
        .agg(
            F.count("*").alias("posts"),
            F.count_if(observed_seconds > 0).alias("seen_again"),
            *(
                F.avg(F.when(observed_seconds > 0, expr)).alias(name)
                for name, expr in metric_exprs.items()
            ),
        )
    )
