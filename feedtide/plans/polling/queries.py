"""Queries over ``poll_responses``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.numbers import percentage_where
from feedtide.functions.times import HOUR, seconds_between, window_start
from feedtide.operators.bursts import pauses
from feedtide.operators.decode import QUARANTINE_REASONS, classify_responses
from feedtide.operators.ordered import assign_balanced_blocks, runs
from feedtide.scratch import checkpoint, new_scratch_path
from feedtide.sources.replies import polls_to_records
from feedtide.sources.tables import read_table, stream_table
from feedtide.sources.topic import FolderTopic
from feedtide.streaming.ingest import publish
from feedtide.streaming.runner import StreamConfig

# Sentinel that a poller sends instead of a response when authentication fails.
INVALID_TOKEN_RESPONSE = "access token is not valid"


def publish_poll_responses(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Stream poll responses to a topic, excluding the Forbidden response, and return the topic's records."""
    folder = folder or new_scratch_path(spark, "ingest")
    topic = FolderTopic(f"{folder}/topic")
    responses = polls_to_records(stream_table(spark, data_dir, "poll_responses"))
    publish(responses, topic, StreamConfig(f"{folder}/checkpoint")).awaitTermination()
    return topic.read(spark).select(
        F.col("record_offset").alias("poll_id"), "record_value", "arrival_ts"
    )


def poll_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count polls by outcome and compute the failure rate per community and hour."""
    outcome = F.col("outcome")
    is_invalid_token = F.col("record_value").eqNullSafe(INVALID_TOKEN_RESPONSE)
    return (
        _read_classified_polls(spark, data_dir)
        .groupBy("subreddit", window_start("polled_at", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("polls"),
            F.count_if(outcome == "forbidden").alias("forbidden"),
            F.count_if(outcome == "rate_limited").alias("rate_limited"),
            F.count_if(outcome == "post").alias("with_post"),
            F.count_if(is_invalid_token).alias("no_token"),
            F.count_if(outcome.isin(*QUARANTINE_REASONS) & ~is_invalid_token).alias(
                "other"
            ),
            percentage_where(outcome != "post").alias("failure_percentage"),
        )
    )


def poll_failure_streaks(
    spark: SparkSession, data_dir: str, *, min_polls: int = 3
) -> DataFrame:
    """Find each community's runs of consecutive polls that returned no post, where posts were likely missed."""
    order_cols = ["polled_at", "poll_id"]
    polls = _read_classified_polls(spark, data_dir)
    # The scan reads its input more than once, so checkpoint to avoid reparsing the responses.
    polls = checkpoint(
        polls.select(
            "subreddit", *order_cols, (F.col("outcome") != "post").alias("failed")
        )
    )
    return (
        runs(
            assign_balanced_blocks(polls, ["subreddit"], order_cols),
            ["subreddit"],
            order_cols,
            ["failed"],
        )
        .filter(F.col("failed") & (F.col("length") >= min_polls))
        .select(
            F.col("first.poll_id").alias("first_poll_id"),
            "subreddit",
            F.col("first.polled_at").alias("started_at"),
            F.col("last.polled_at").alias("ended_at"),
            F.col("length").alias("polls"),
            F.col("following.polled_at").alias("recovered_at"),
        )
    )


def polling_pauses(
    spark: SparkSession, data_dir: str, *, longer_than_seconds: int = 300
) -> DataFrame:
    """Find gaps in which a community was not polled at all, which do not show up as failed polls."""
    polls = read_table(spark, data_dir, "poll_responses").withColumnRenamed(
        "polled_at", "arrival_ts"
    )
    return (
        pauses(polls, ["subreddit"], longer_than_seconds)
        .dropna(subset="resumed_at")
        .withColumnRenamed("silent_from", "paused_at")
        .withColumn("seconds", seconds_between("paused_at", "resumed_at"))
    )


def _read_classified_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_responses(
        read_table(spark, data_dir, "poll_responses").withColumnRenamed(
            "body", "record_value"
        )
    )
