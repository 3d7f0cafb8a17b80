"""Mergeable partial aggregates for computing a window's seven metrics without rereading its posts.

*Counts* of words, authors and domains are additive, and a retracted post has a weight of -1.
*Totals* are also mergeable, but include min/max values, so they must be recomputed after a retraction.
Both are grouped by window unless other ``keys`` are given. Keys must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.functions.numbers import percentage
from feedtide.functions.times import shift
from feedtide.operators.dedup import POSITION_COLUMNS
from feedtide.operators.frequency import most_frequent_value, explode_field_values
from feedtide.operators.metrics import (
    FLAG_FIELDS,
    METRICS,
    MetricConfig,
    frequency_metric_fields,
    last_post_gap_minutes,
    subscriber_range_from_bounds,
    get_latest_two_creation_times,
)

COUNTS_SCHEMA = (
    "window_start timestamp, field string, field_value string, occurrences bigint"
)
TOTALS_SCHEMA = (
    "window_start timestamp, posts bigint, over_18 bigint, is_original_content bigint, lowest bigint, highest bigint, "
    "first struct<arrival_ts: timestamp, partition_id: bigint, record_offset: bigint, subscribers: bigint>, "
    "newest double, second_newest double"
)
_WINDOW_KEYS = ("window_start",)


def value_counts(
    posts: DataFrame, weight: Column | int = 1, keys: Sequence[str] = _WINDOW_KEYS
) -> DataFrame:
    """Emit a partial count of ``weight`` for each field value in ``posts``. Fields are identified by index."""
    fields = {
        str(index): values
        for index, values in enumerate(frequency_metric_fields().values())
    }
    return explode_field_values(
        posts.withColumn("occurrences", F.lit(weight)), [*keys, "occurrences"], fields
    )


def merge_counts(counts: DataFrame, keys: Sequence[str] = _WINDOW_KEYS) -> DataFrame:
    """Sum partial counts per key, field and value, dropping those that net to zero."""
    merged_counts = counts.groupBy(*keys, "field", "field_value").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return merged_counts.filter(F.col("occurrences") != 0)


def window_totals(posts: DataFrame, keys: Sequence[str] = _WINDOW_KEYS) -> DataFrame:
    """Aggregate ``posts`` into one row of totals per key."""
    subscribers = F.col("subreddit_subscribers")
    totals = posts.groupBy(*keys).agg(
        F.count("*").alias("posts"),
        *(F.count_if(flag).alias(flag) for flag in FLAG_FIELDS),
        F.min(subscribers).alias("lowest"),
        F.max(subscribers).alias("highest"),
        F.min(
            F.struct(
                *POSITION_COLUMNS,
                F.coalesce(subscribers, F.lit(0)).alias("subscribers"),
            )
        ).alias("first"),
    )
    return totals.join(get_latest_two_creation_times(posts, keys), list(keys), "left")


def merge_totals(totals: DataFrame, keys: Sequence[str] = _WINDOW_KEYS) -> DataFrame:
    """Merge partial totals into one row per key. Expects a few rows per key, covering disjoint sets of posts."""
    creation_times = F.sort_array(
        F.flatten(F.collect_list(F.array("newest", "second_newest"))), asc=False
    )
    return totals.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("posts", *FLAG_FIELDS)),
        *(F.min(name).alias(name) for name in ("lowest", "first")),
        F.max("highest").alias("highest"),
        creation_times[0].alias("newest"),
        creation_times[1].alias("second_newest"),
    )


def finalize_metrics(
    totals: DataFrame, counts: DataFrame, config: MetricConfig
) -> DataFrame:
    """Derive the ``compute_window_metrics`` output from one ``totals`` row per window and partial ``counts``."""
    end = shift("window_start", config.window_seconds).alias("window_end")
    return compute_metrics(totals, merge_counts(counts), _WINDOW_KEYS, config).select(
        "window_start", end, "posts", *METRICS
    )


def compute_metrics(
    totals: DataFrame, counts: DataFrame, keys: Sequence[str], config: MetricConfig
) -> DataFrame:
    """Compute the ``posts`` count and the seven metrics per key from merged ``totals`` and ``counts``."""
    mode_exprs = (
        most_frequent_value(
            F.when(F.col("field") == str(index), F.col("field_value")),
            F.col("occurrences"),
        ).alias(name)
        for index, name in enumerate(frequency_metric_fields())
    )
    min_subscribers = (
        F.least("lowest", "first.subscribers")
        if config.first_gap_is_zero
        else F.col("lowest")
    )
    numeric_metrics = {
        "percentage_18plus": percentage(F.col("over_18"), F.col("posts")),
        "percentage_original_content": percentage(
            F.col("is_original_content"), F.col("posts")
        ),
        "minutes_since_last_post": last_post_gap_minutes(config.float32_times),
        "subscribers_since_last_stream": subscriber_range_from_bounds(
            F.col("highest"), min_subscribers
        ),
    }
    return (
        totals.join(counts.groupBy(*keys).agg(*mode_exprs), list(keys), "left")
        .withColumns(numeric_metrics)
        .select(*keys, "posts", *METRICS)
    )
