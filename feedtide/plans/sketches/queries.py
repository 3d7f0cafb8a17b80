"""Approximate queries that use fixed-size sketches with bounded error."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.posts import has_known_author
from feedtide.functions.text import words
from feedtide.functions.times import MICROS, is_valid_creation_time, utc_date
from feedtide.operators.bloom import IdBloomFilter
from feedtide.operators.decode import decode_records
from feedtide.operators.summaries import author_sketches, estimate_distinct_authors
from feedtide.scratch import checkpoint, new_scratch_path, write_table
from feedtide.sources.tables import read_posts, read_table

# 2^15 hashes: exact up to that many authors, with a 0.55% standard error beyond that. Uses at most 512 KB.
THETA_LOG_SIZE = 15
# The error in a word's count is less than 3.5 / 10,000 of the total word count.
TRACKED_WORDS = 10_000
# The relative rank error of a quantile is at most 1 / 2,000.
QUANTILE_ACCURACY = 2_000


def approx_distinct_authors(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Write a HyperLogLog sketch of authors per community and day, then merge them to estimate distinct counts."""
    sketches = author_sketches(read_posts(spark, data_dir, "subreddit", "author"))
    return estimate_distinct_authors(
        write_table(sketches, folder or new_scratch_path(spark, "author-sketches"))
    )


def approx_frequent_words(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.0045
) -> DataFrame:
    """Find each day's most frequent title words using a frequent-items sketch instead of exact counts.

    By default, words with at least 0.5% of the day's total are always reported, and those below 0.4% never are.
    """
    max_items = F.lit(2 * math.ceil(1 / min_share))
    top_words = F.call_function(
        "approx_top_k", F.col("word"), max_items, F.lit(TRACKED_WORDS)
    )
    return (
        read_posts(spark, data_dir, "title")
        .select(
            utc_date("arrival_ts").alias("day"), F.explode(words("title")).alias("word")
        )
        .groupBy("day")
        .agg(top_words.alias("frequent"), F.count("*").alias("day_words"))
        .select("day", F.inline("frequent").alias("word", "occurrences"), "day_words")
        .filter(F.col("occurrences") >= F.col("day_words") * min_share)
    )


def approx_capture_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily p50, p90 and p99 lag from post creation to arrival, in seconds."""
    quantiles = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    lag_seconds = F.unix_micros("arrival_ts") / MICROS - F.col("created_utc")
    lag_quantiles = F.percentile_approx(
        lag_seconds, list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        read_posts(spark, data_dir, "created_utc")
        .filter(is_valid_creation_time("created_utc"))
        .groupBy(utc_date("arrival_ts").alias("day"))
        .agg(
            F.count("*").alias("posts"),
            *(lag_quantiles[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def approx_stored_id_check(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Write a Bloom filter of the stored ids and probe it to identify the topic's posts that are definitely new."""
    path = folder or new_scratch_path(spark, "stored-ids")
    IdBloomFilter.build(read_table(spark, data_dir, "stored_posts")).save(path)
    sightings = decode_records(read_table(spark, data_dir, "topic_records"), fields=())
    posts = sightings.groupBy("id").agg(F.min("arrival_ts").alias("arrival_ts"))
    return IdBloomFilter.load(spark, path).probe(posts, "maybe_stored")


def approx_audience_overlap(
    spark: SparkSession, data_dir: str, *, communities: int = 50
) -> DataFrame:
    """Estimate author union and intersection sizes for each pair of top communities using theta sketches.

    Only the top ``communities`` by post count are paired, so the number of pairs does not grow with the data.
    """
    posts = (
        read_posts(spark, data_dir, "subreddit", "author")
        .dropna(subset="subreddit")
        .filter(has_known_author())
    )
    top_communities = (
        posts.groupBy("subreddit")
        .count()
        .orderBy(F.desc("count"), "subreddit")
        .limit(communities)
    )
    sketches = checkpoint(
        posts.join(F.broadcast(top_communities), "subreddit", "left_semi")
        .groupBy("subreddit")
        .agg(F.theta_sketch_agg(F.xxhash64("author"), THETA_LOG_SIZE).alias("authors"))
    )
    pairs = (
        sketches.agg(F.sort_array(F.collect_list("subreddit")).alias("names"))
        .select("names", F.posexplode("names").alias("index", "subreddit_a"))
        .select(
            "subreddit_a",
            F.explode(F.slice("names", F.col("index") + 2, communities)).alias(
                "subreddit_b"
            ),
        )
    )
    for side in "ab":
        pairs = pairs.join(
            sketches.toDF(f"subreddit_{side}", side), f"subreddit_{side}"
        )
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", THETA_LOG_SIZE))
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return pairs.select(
        "subreddit_a",
        "subreddit_b",
        union_size.alias("either_authors"),
        F.least(intersection_size, union_size).alias("shared_authors"),
    )
