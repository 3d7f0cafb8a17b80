"""Queries over posts in 500-second arrival-time windows. Empty windows produce no rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtide.functions.text import tokens
from feedtide.functions.times import (
    DAY,
    WINDOW_SECONDS,
    creation_time,
    is_valid_creation_time,
    shift,
    window_start,
)
from feedtide.operators.frequency import (
    count_values,
    summarize_frequencies,
    with_count_rank,
)
from feedtide.operators.metrics import (
    FLAG_FIELDS,
    METRIC_FIELDS,
    PRECISE_METRIC_CONFIG,
    compute_content_metrics,
    content_share_aggregates,
    last_post_gap_minutes,
    subscriber_range,
    get_latest_two_creation_times,
    compute_window_metrics,
)
from feedtide.sources.tables import read_posts, read_sightings

_WINDOW_KEYS = ["window_start"]


def all_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the consumer's seven metrics for every window in the archive, in one batch without using a store."""
    return compute_window_metrics(read_posts(spark, data_dir, *METRIC_FIELDS))


def community_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven metrics per community and window at full precision."""
    posts = read_posts(spark, data_dir, "subreddit", *METRIC_FIELDS)
    return compute_window_metrics(
        posts, by=["subreddit"], rules=PRECISE_METRIC_CONFIG
    ).drop("window_end")


def window_top_title_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent title token in each window, with its count and the total token count."""
    return summarize_frequencies(
        _read_windowed_posts(spark, data_dir, "title"), _WINDOW_KEYS, tokens("title")
    ).select(
        *_WINDOW_KEYS,
        F.col("winner").alias("most_popular_word_in_title"),
        "occurrences",
        F.col("total").alias("tokens"),
    )


def window_top_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the author with the most posts in each window and the number of authors tied for first."""
    return summarize_frequencies(
        _read_windowed_posts(spark, data_dir, "author"), _WINDOW_KEYS, F.array("author")
    ).select(
        *_WINDOW_KEYS,
        F.col("winner").alias("most_frequent_author"),
        F.col("occurrences").alias("author_posts"),
        F.col("tied").alias("tied_authors"),
    )


def window_top_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most linked domain in each window and the distinct domain count."""
    return summarize_frequencies(
        _read_windowed_posts(spark, data_dir, "domain"), _WINDOW_KEYS, F.array("domain")
    ).select(
        *_WINDOW_KEYS,
        F.col("winner").alias("most_frequent_domain"),
        F.col("occurrences").alias("domain_posts"),
        F.col("distinct").alias("domains"),
    )


def window_content_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each window's post count and percentages of adult and original content."""
    return (
        _read_windowed_posts(spark, data_dir, *FLAG_FIELDS)
        .groupBy(*_WINDOW_KEYS)
        .agg(*content_share_aggregates())
    )


def window_last_post_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute minutes between each window's two latest posts, exactly and with the stored metric's float32 rounding."""
    posts = _read_windowed_posts(spark, data_dir, "created_utc")
    return (
        posts.groupBy(*_WINDOW_KEYS)
        .agg(F.count_if(is_valid_creation_time("created_utc")).alias("dated_posts"))
        .join(get_latest_two_creation_times(posts, _WINDOW_KEYS), _WINDOW_KEYS, "left")
        .select(
            *_WINDOW_KEYS,
            "dated_posts",
            last_post_gap_minutes(float32_times=False).alias("minutes_exact"),
            last_post_gap_minutes(float32_times=True).alias("minutes_since_last_post"),
        )
    )


def window_subscriber_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each window's subscriber count range, with and without the stored metric's first-post rule."""
    return (
        _read_windowed_posts(spark, data_dir, "subreddit_subscribers")
        .groupBy(*_WINDOW_KEYS)
        .agg(
            F.max("subreddit_subscribers").alias("highest"),
            F.min("subreddit_subscribers").alias("lowest"),
            subscriber_range(first_gap_is_zero=False).alias("subscriber_range"),
            subscriber_range(first_gap_is_zero=True).alias(
                "subscribers_since_last_stream"
            ),
        )
    )


def window_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each window's full, ranked frequency tables of title tokens, authors and domains."""
    fields = {
        "word": tokens("title"),
        "author": F.array("author"),
        "domain": F.array("domain"),
    }
    counts = count_values(
        _read_windowed_posts(spark, data_dir, "title", "author", "domain"),
        _WINDOW_KEYS,
        fields,
    )
    return with_count_rank(
        counts, [*_WINDOW_KEYS, "field"], "occurrences", "value_rank"
    )


def creation_time_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics per creation-time window, with a count of posts that arrived after the window ended."""
    posts = (
        read_posts(spark, data_dir, "created_utc", "author", "domain", *FLAG_FIELDS)
        .withColumn("window_start", window_start(creation_time("created_utc")))
        .dropna(subset=_WINDOW_KEYS)
    )
    late_count = F.count_if(
        F.col("arrival_ts") >= shift("window_start", WINDOW_SECONDS)
    ).alias("arrived_after_end")
    return compute_content_metrics(posts, _WINDOW_KEYS, late_count).select(
        *_WINDOW_KEYS,
        "posts",
        "arrived_after_end",
        "percentage_18plus",
        "percentage_original_content",
        "most_frequent_author",
        "most_frequent_domain",
    )


def post_volume_spikes(
    spark: SparkSession, data_dir: str, *, deviations: int = 3
) -> DataFrame:
    """Flag windows whose post count is over ``deviations`` standard deviations above the trailing one-day mean.

    Empty windows count as 0. Each window's count is replicated to its own day's partition and the next,
    so that days are processed in parallel. Sums are exact integers, so rounding cannot affect the flag.
    """
    windows_per_day = DAY // WINDOW_SECONDS
    start_seconds = F.unix_seconds(window_start("arrival_ts"))
    # The earliest sighting is never a duplicate, so finding the first window needs no deduplication.
    first_window_start = (
        read_sightings(spark, data_dir).agg(F.min(start_seconds)).first()[0] or 0
    )
    counts = (
        read_posts(spark, data_dir)
        .groupBy(start_seconds.alias("start"))
        .agg(F.count("*").alias("posts"))
    )

    epoch_day = F.floor(F.col("start") / DAY)
    post_count = F.col("posts").cast("decimal(15,0)")
    trailing_window = (
        Window.partitionBy("day")
        .orderBy("start")
        .rangeBetween(-windows_per_day * WINDOW_SECONDS, -1)
    )
    total, sum_squares = (
        F.coalesce(F.sum(term).over(trailing_window), F.lit(0))
        for term in (post_count, post_count * post_count)
    )
    # The deviation from the mean is scaled by the number of windows, and the variance by that number squared.
    scaled_deviation = post_count * windows_per_day - F.col("total")
    scaled_variance = F.col("squares") * windows_per_day - F.col("total") * F.col(
        "total"
    )
    return (
        counts.withColumn("day", F.explode(F.array(epoch_day, epoch_day + 1)))
        .withColumns({"total": total, "squares": sum_squares})
        .filter(
            (F.col("day") == epoch_day)
            & (F.col("start") >= first_window_start + windows_per_day * WINDOW_SECONDS)
        )
        .select(
            F.timestamp_seconds("start").alias("window_start"),
            "posts",
            (F.col("total").cast("double") / windows_per_day).alias("baseline_mean"),
            (F.sqrt(scaled_variance) / windows_per_day).alias("baseline_stddev"),
            (
                (scaled_deviation > 0)
                & (
                    scaled_deviation * scaled_deviation
                    > scaled_variance * deviations**2
                )
            ).alias("is_spike"),
        )
    )


def _read_windowed_posts(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return read_posts(spark, data_dir, *columns).withColumn(
        "window_start", window_start("arrival_ts")
    )
