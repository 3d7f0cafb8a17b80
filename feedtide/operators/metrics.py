"""The seven metrics of a window of posts, and their form as stored documents."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.functions.numbers import percentage_where, cast_text
from feedtide.functions.text import tokens
from feedtide.functions.times import (
    WINDOW_SECONDS,
    is_valid_creation_time,
    shift,
    window_start,
)
from feedtide.operators.dedup import position
from feedtide.operators.frequency import compute_modes, top_k

# The metrics under their stored names, with the type of each.
METRICS = {
    "most_popular_word_in_title": "string",
    "percentage_18plus": "double",
    "percentage_original_content": "double",
    "most_frequent_author": "string",
    "most_frequent_domain": "string",
    "minutes_since_last_post": "bigint",
    "subscribers_since_last_stream": "bigint",
}
FLAG_FIELDS = ("over_18", "is_original_content")
# The fields of a post that the metrics read.
METRIC_FIELDS = (
    "title",
    "author",
    "domain",
    *FLAG_FIELDS,
    "created_utc",
    "subreddit_subscribers",
)


@dataclass(frozen=True)
class MetricConfig:
    """How metrics are computed. The defaults keep new values comparable with existing stores.

    ``float32_times`` rounds creation times to 32-bit floats, which today moves them in steps of
    128 seconds. ``first_gap_is_zero`` reads a missing subscriber count as 0 in a window's first post.
    """

    window_seconds: int = WINDOW_SECONDS
    float32_times: bool = True
    first_gap_is_zero: bool = True


DEFAULT_METRIC_CONFIG = MetricConfig()
PRECISE_METRIC_CONFIG = MetricConfig(float32_times=False, first_gap_is_zero=False)


def content_share_aggregates() -> list[Column]:
    """Aggregates: the number of posts and the percentages of adult and of original content."""
    return [
        F.count("*").alias("posts"),
        percentage_where("over_18").alias("percentage_18plus"),
        percentage_where("is_original_content").alias("percentage_original_content"),
    ]


def subscriber_range(first_gap_is_zero: bool) -> Column:
    """Aggregate: highest minus lowest subscriber count, or 0 if either stands for "unknown"."""
    subscribers = F.col("subreddit_subscribers")
    highest = F.max(subscribers)
    lowest = F.min(subscribers)
    if first_gap_is_zero:
        lowest = F.least(
            lowest, F.min_by(F.coalesce(subscribers, F.lit(0)), position())
        )
    return subscriber_range_from_bounds(highest, lowest)


def subscriber_range_from_bounds(highest: Column, lowest: Column) -> Column:
    """The rule of ``subscriber_range``, for extremes that are already known."""
    return F.when(
        (highest > 0) & (lowest != 0), F.try_subtract(highest, lowest)
    ).otherwise(0)


def get_latest_two_creation_times(posts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The ``newest`` and ``second_newest`` creation time per group; a lone time has no second."""
    time = F.col("created_utc")
    dated = posts.filter(is_valid_creation_time("created_utc")).select(*keys, time)
    return (
        top_k(dated, keys, [F.desc("created_utc")], 2, "recency")
        .groupBy(*keys)
        .agg(
            F.max(time).alias("newest"),
            F.min(F.when(F.col("recency") == 2, time)).alias("second_newest"),
        )
    )


def last_post_gap_minutes(float32_times: bool) -> Column:
    """The whole minutes between the columns of ``two_newest``; 0 where they are null."""
    precision = "float" if float32_times else "double"
    seconds = F.col("newest").cast(precision) - F.col("second_newest").cast(precision)
    return F.coalesce(F.floor(seconds.cast("double") / 60), F.lit(0))


def _author_domain_fields() -> dict[str, Column]:
    """The fields behind the author and domain metrics, for ``commonest_values``."""
    return {
        "most_frequent_author": F.array("author"),
        "most_frequent_domain": F.array("domain"),
    }


def frequency_metric_fields() -> dict[str, Column]:
    """The values behind each of the three metrics that name the commonest of them."""
    return {"most_popular_word_in_title": tokens("title"), **_author_domain_fields()}


def compute_content_metrics(
    posts: DataFrame, keys: Sequence[str], *totals: Column
) -> DataFrame:
    """Per group, the content shares, any further aggregates, and the leading author and domain."""
    shares = posts.groupBy(*keys).agg(*content_share_aggregates(), *totals)
    return shares.join(
        compute_modes(posts, keys, _author_domain_fields()), list(keys), "left"
    )


def compute_window_metrics(
    posts: DataFrame,
    by: Sequence[str] = (),
    rules: MetricConfig = DEFAULT_METRIC_CONFIG,
) -> DataFrame:
    """All seven metrics for each tumbling window of ``arrival_ts`` that has posts.

    ``posts`` holds each post once. ``by`` names further keys; posts with a null key are left out.
    Every part is reduced within each task before it is shuffled by window, so one window may hold
    all the posts. The three parts end up partitioned alike and join without another shuffle.
    """
    keys = [*by, "window_start"]
    posts = posts.withColumn(
        "window_start", window_start("arrival_ts", rules.window_seconds)
    ).dropna(subset=keys)
    totals = posts.groupBy(*keys).agg(
        *content_share_aggregates(),
        subscriber_range(rules.first_gap_is_zero).alias(
            "subscribers_since_last_stream"
        ),
    )
    winners = compute_modes(posts, keys, frequency_metric_fields())
    return (
        totals.join(winners, keys, "left")
        .join(get_latest_two_creation_times(posts, keys), keys, "left")
        .withColumn(
            "minutes_since_last_post", last_post_gap_minutes(rules.float32_times)
        )
        .select(
            *keys,
            shift("window_start", rules.window_seconds).alias("window_end"),
            "posts",
            *METRICS,
        )
    )


def build_metric_documents(metrics: DataFrame) -> DataFrame:
    """One row per window and ``metric``, with the ``metric_value`` as text."""
    others = [name for name in metrics.columns if name not in METRICS]
    as_text = metrics.withColumns(
        {name: F.col(name).cast("string") for name in METRICS}
    )
    return as_text.unpivot(others, list(METRICS), "metric", "metric_value")


def metric_value(name: str) -> Column:
    """A document's value in its metric's type; null if unreadable or of another metric than ``name``."""
    return cast_text(
        F.when(F.col("metric") == name, F.col("metric_value")), METRICS[name]
    )


def metric_pivot_aggregates() -> list[Column]:
    """Aggregates that gather a window's documents, one per metric, into seven typed columns."""
    return [F.max(metric_value(name)).alias(name) for name in METRICS]


def get_latest_metric_documents(stored_metrics: DataFrame) -> DataFrame:
    """Key documents that carry no window bounds, keeping the last written for each key.

    A document is written just after its window ends, so it belongs to the last window that ended
    by ``written_at``. ``writes`` counts the documents of the key. Works on batches and streams.
    """
    keys = ["subreddit", "window_start", "metric"]
    return (
        stored_metrics.withColumn(
            "window_start", shift(window_start("written_at"), -WINDOW_SECONDS)
        )
        .groupBy(*keys)
        .agg(
            F.max(F.struct("written_at", "doc_id", "metric_value")).alias("last"),
            F.count("*").alias("writes"),
        )
        .select(*keys, "last.metric_value", "last.doc_id", "last.written_at", "writes")
    )
