"""Metrics over finalized tumbling windows and continuously updated sliding windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.numbers import percentage
from feedtide.functions.times import WINDOW_SECONDS, shift, window_start
from feedtide.operators.frequency import most_frequent_value
from feedtide.operators.metrics import FLAG_FIELDS, compute_content_metrics
from feedtide.stores.posts import PostChanges
from feedtide.stores.table import KeyedTable
from feedtide.streaming.views.follow import HighWatermark, get_first_open_window_start

_WINDOW_SCHEMA = (
    "window_start timestamp, window_end timestamp, posts bigint, "
    "percentage_18plus double, percentage_original_content double"
)


class ClosedWindows:
    """Appends a window's metrics once the high watermark is ``grace_seconds`` past its end.

    This is the only view that is never corrected: records that arrive after the grace period are still
    stored as posts, but do not change the published results.
    """

    fields = ("author", "domain", *FLAG_FIELDS)

    def __init__(
        self, spark: SparkSession, path: str, grace_seconds: int = 600
    ) -> None:
        schema = f"{_WINDOW_SCHEMA}, most_frequent_author string, most_frequent_domain string"
        self.published = KeyedTable(
            spark, f"{path}/published", schema, ["window_start"]
        )
        self.clock = HighWatermark(spark, f"{path}/clock")
        self.tables = (self.published, self.clock)
        self.grace_seconds = grace_seconds

    def refresh(self, changes: PostChanges) -> None:
        previous_watermark, watermark = self.clock.advanced(changes.clock)
        closing_span = get_first_open_window_start(
            previous_watermark, self.grace_seconds
        ), get_first_open_window_start(watermark, self.grace_seconds)
        posts = changes.posts.read_within([closing_span]).withColumn(
            "window_start", window_start("arrival_ts")
        )
        closed_windows = compute_content_metrics(posts, ["window_start"])
        self.published.upsert(
            closed_windows.withColumn(
                "window_end", shift("window_start", WINDOW_SECONDS)
            ),
            changes.label,
        )
        self.clock.save(watermark, changes.label)

    def result(self) -> DataFrame:
        """Return all published windows."""
        return self.published.rows()


class SlidingMetrics:
    """Content percentages and top domain per community, over sliding windows of ``steps`` 500-second intervals."""

    fields = ("subreddit", "domain", *FLAG_FIELDS)

    def __init__(self, spark: SparkSession, path: str, steps: int = 7) -> None:
        schema = f"subreddit string, {_WINDOW_SCHEMA}, most_frequent_domain string"
        self.windows = KeyedTable(
            spark,
            f"{path}/windows",
            schema,
            ["subreddit", "window_start"],
            "window_start",
        )
        self.tables = (self.windows,)
        self.length_seconds = steps * WINDOW_SECONDS

    def refresh(self, changes: PostChanges) -> None:
        overlap_seconds = self.length_seconds - WINDOW_SECONDS
        start = changes.first_window(WINDOW_SECONDS) - overlap_seconds
        step_start = window_start("arrival_ts")

        def filter_affected(
            df: DataFrame, column: str, lookahead_seconds: int
        ) -> DataFrame:
            affected_steps = F.array(
                *(
                    shift(step_start, seconds)
                    for seconds in range(
                        -overlap_seconds, lookahead_seconds + 1, WINDOW_SECONDS
                    )
                )
            )
            return changes.touched(
                df, "subreddit", F.explode(affected_steps).alias(column)
            )

        posts = changes.posts.read(start).select(
            "id", *self.fields, step_start.alias("step")
        )
        updated_windows = filter_affected(
            self._metrics(filter_affected(posts, "step", overlap_seconds)),
            "window_start",
            0,
        )
        self.windows.replace(
            filter_affected(self.windows.read(start), "window_start", 0),
            updated_windows,
            changes.label,
        )

    def result(self) -> DataFrame:
        """Return all non-empty windows, including open ones."""
        return self.windows.rows()

    def _metrics(self, posts: DataFrame) -> DataFrame:
        """Compute window metrics, pre-aggregating per step so only counts are replicated across overlapping windows."""
        step_counts = (
            posts.dropna(subset="subreddit")
            .groupBy("subreddit", "domain", "step")
            .agg(
                F.count("*").alias("posts"),
                *(F.count_if(flag).alias(flag) for flag in FLAG_FIELDS),
            )
        )
        window = F.window(
            "step", f"{self.length_seconds} seconds", f"{WINDOW_SECONDS} seconds"
        )
        domain_counts = step_counts.groupBy("subreddit", window, "domain").agg(
            *(F.sum(name).alias(name) for name in ("posts", *FLAG_FIELDS))
        )
        bounds = (
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
        )
        return domain_counts.groupBy("subreddit", *bounds).agg(
            F.sum("posts").alias("posts"),
            percentage(F.sum("over_18"), F.sum("posts")).alias("percentage_18plus"),
            percentage(F.sum("is_original_content"), F.sum("posts")).alias(
                "percentage_original_content"
            ),
            most_frequent_value(F.col("domain"), F.col("posts")).alias(
                "most_frequent_domain"
            ),
        )
