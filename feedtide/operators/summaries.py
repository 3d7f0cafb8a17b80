"""Pre-aggregated summaries that are written once and rolled up to longer periods without rereading posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtide.functions.text import tokens
from feedtide.functions.times import utc_date, window_start

# 2^14 registers: a standard error of 0.8%, in at most 16 KB.
HLL_LOG_SIZE = 14


def count_words_by_window(posts: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each title token (``word``) per window."""
    return (
        posts.select(
            window_start("arrival_ts").alias("window_start"),
            F.explode(tokens("title")).alias("word"),
        )
        .groupBy("window_start", "word")
        .agg(F.count("*").alias("occurrences"))
    )


def count_words_by_day(window_counts: DataFrame) -> DataFrame:
    """Aggregate the output of ``count_words_by_window`` by window start date."""
    return window_counts.groupBy(utc_date("window_start").alias("day"), "word").agg(
        F.sum("occurrences").alias("occurrences"), F.count("*").alias("windows")
    )


def author_sketches(posts: DataFrame) -> DataFrame:
    """Count ``posts`` with an author and build a HyperLogLog ``sketch`` of authors per community and day."""
    # Hash authors first because the sketch ignores empty strings.
    return (
        posts.dropna(subset=["subreddit", "author"])
        .groupBy("subreddit", utc_date("arrival_ts").alias("day"))
        .agg(
            F.count("*").alias("posts"),
            F.hll_sketch_agg(F.xxhash64("author"), HLL_LOG_SIZE).alias("sketch"),
        )
    )


def estimate_distinct_authors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct authors from any ``author_sketches`` rows: per community and day, per community and overall."""
    level = F.when(F.col("subreddit").isNull(), "all").when(
        F.col("day").isNull(), "community"
    )
    return (
        sketches.rollup("subreddit", "day")
        .agg(
            F.sum("posts").alias("posts"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("authors"),
        )
        .select(level.otherwise("community_day").alias("level"), "*")
    )
