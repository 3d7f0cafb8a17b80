"""Author views: activity sessions, and new versus returning authors per community."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtide.functions.posts import has_known_author
from feedtide.functions.times import WINDOW_SECONDS, timestamp_literal, window_start
from feedtide.operators.bursts import slot_spans, with_burst_start
from feedtide.operators.frequency import explode_field_values
from feedtide.scratch import cached
from feedtide.stores.posts import PostChanges
from feedtide.stores.table import NEW_KEY_COLUMN, REMOVED_COLUMN, KeyedTable


class AuthorSessions:
    """Each author's posts, grouped into sessions that end after more than ``gap_seconds`` of inactivity.

    A late post can merge two sessions and a retracted post can split one, so sessions are recomputed from one
    gap before the earliest change. Older posts are never read: ``tallies`` stores each session's post counts
    by community and domain, and subtracting the recent posts gives the counts for the older ones.
    """

    fields = ("author", "subreddit", "domain")

    def __init__(self, spark: SparkSession, path: str, gap_seconds: int = 1800) -> None:
        schema = (
            "author string, session_start timestamp, session_end timestamp, "
            "field string, field_value string, posts bigint"
        )
        keys = ["author", "session_end", "field", "field_value"]
        self.tallies = KeyedTable(spark, f"{path}/tallies", schema, keys, "session_end")
        self.tables = (self.tallies,)
        self.gap_seconds = gap_seconds

    def refresh(self, changes: PostChanges) -> None:
        cutoff = changes.since - self.gap_seconds
        group_keys = ["author", "field", "field_value"]
        existing_counts = changes.touched(self.tallies.read(cutoff), "author")
        recent_values = self._values(
            changes.touched(changes.posts.read(cutoff), "author"), F.lit(1)
        )
        spans = slot_spans(
            recent_values, group_keys, self.gap_seconds, F.sum("posts").alias("posts")
        )
        if self.tallies.writes():
            # Stored counts predate this batch. Apply its deltas and subtract recent posts to get pre-cutoff counts.
            deltas = self._values(
                changes.rows(), F.when(F.col(REMOVED_COLUMN), -1).otherwise(1)
            )
            older_counts = (
                existing_counts.unionByName(
                    deltas.union(recent_values.withColumn("posts", F.lit(-1))),
                    allowMissingColumns=True,
                )
                .groupBy(*group_keys)
                .agg(
                    F.sum("posts").alias("posts"),
                    F.min("session_start").alias("first_at"),
                )
                .filter(F.col("posts") > 0)
            )
            # A session that spans the cutoff has an unchanged post within one gap after the cutoff.
            cutoff_slot = window_start(timestamp_literal(cutoff), self.gap_seconds)
            spans = spans.unionByName(
                older_counts.withColumns(
                    {"last_at": timestamp_literal(cutoff), "slot": cutoff_slot}
                )
            )
        with cached(spans):
            self.tallies.replace(existing_counts, self._tallied(spans), changes.label)

    def result(self) -> DataFrame:
        """Return all sessions, including open ones."""
        field = F.col("field")
        return (
            self.tallies.read()
            .groupBy("author", "session_start", "session_end")
            .agg(
                F.sum(F.when(field == "posts", F.col("posts"))).alias("posts"),
                *(
                    F.count_if(field == name).alias(name)
                    for name in ("communities", "domains")
                ),
            )
        )

    @staticmethod
    def _values(posts: DataFrame, weight: Column) -> DataFrame:
        field_arrays = {
            "posts": F.array(F.lit("")),
            "communities": F.array("subreddit"),
            "domains": F.array("domain"),
        }
        weighted_posts = posts.filter(has_known_author()).withColumn("posts", weight)
        return explode_field_values(
            weighted_posts, ["author", "arrival_ts", "posts"], field_arrays
        )

    def _tallied(self, spans: DataFrame) -> DataFrame:
        time_bounds = F.min("first_at").alias("first_at"), F.max("last_at").alias(
            "last_at"
        )
        slots = spans.groupBy("author", "slot").agg(*time_bounds)
        sessions = with_burst_start(slots, ["author"], self.gap_seconds).select(
            "author",
            "slot",
            F.col("burst_start").alias("session_start"),
            F.max("last_at")
            .over(Window.partitionBy("author", "burst_start"))
            .alias("session_end"),
        )
        return (
            spans.join(sessions, ["author", "slot"])
            .groupBy(*self.tallies.keys, "session_start")
            .agg(F.sum("posts").alias("posts"))
        )


class NewAuthors:
    """First-time and returning authors per community and window.

    ``roster`` stores the window in which each author first posted in each community, which avoids
    rereading posts from unchanged windows. ``totals`` stores the author count per community.
    """

    fields = ("subreddit", "author")

    def __init__(self, spark: SparkSession, path: str) -> None:
        window_schema = "subreddit string, window_start timestamp"
        counts_schema = f"{window_schema}, new_authors bigint, returning_authors bigint, authors_so_far bigint"
        self.roster = KeyedTable(
            spark, f"{path}/roster", f"{window_schema}, author string", self.fields
        )
        self.totals = KeyedTable(
            spark, f"{path}/totals", "subreddit string, authors bigint", ["subreddit"]
        )
        self.windows = KeyedTable(
            spark,
            f"{path}/windows",
            counts_schema,
            ["subreddit", "window_start"],
            "window_start",
        )
        self.tables = (self.roster, self.totals, self.windows)

    def refresh(self, changes: PostChanges) -> None:
        start = changes.first_window(WINDOW_SECONDS)
        in_refresh_range = F.col("window_start") >= timestamp_literal(start)
        author_keys = list(self.fields)
        posts = changes.touched(changes.posts.read(start), "subreddit").dropna(
            subset=author_keys
        )
        author_windows = posts.select(
            *author_keys, window_start("arrival_ts").alias("window_start")
        ).distinct()
        affected_authors = posts.select(*author_keys).union(
            changes.rows().select(*author_keys).dropna()
        )
        is_first = F.col("window_start") == F.min("window_start").over(
            Window.partitionBy(*author_keys)
        )
        with (
            cached(
                self.roster.matching(affected_authors).select(*author_windows.columns)
            ) as known_authors,
            cached(
                author_windows.union(known_authors.filter(~in_refresh_range))
                .withColumn("is_new", is_first)
                .filter(in_refresh_range)
            ) as activity,
        ):
            self.roster.replace(
                known_authors.filter(in_refresh_range),
                activity.filter("is_new"),
                changes.label,
            )
            self._count_roster(changes.label)
            reverse_running_total = F.sum("new_authors").over(
                Window.partitionBy("subreddit").orderBy(F.desc("window_start"))
            )
            updated_windows = (
                activity.groupBy("subreddit", "window_start")
                .agg(
                    F.count_if("is_new").alias("new_authors"),
                    F.count_if(~F.col("is_new")).alias("returning_authors"),
                )
                .join(self.totals.rows(), "subreddit")
                .withColumn(
                    "authors_so_far",
                    F.col("authors") - reverse_running_total + F.col("new_authors"),
                )
            )
            self.windows.replace(
                changes.touched(self.windows.read(start), "subreddit"),
                updated_windows,
                changes.label,
            )

    def _count_roster(self, label: str) -> None:
        author_delta = (
            F.col(NEW_KEY_COLUMN).cast("bigint") - F.col(REMOVED_COLUMN).cast("bigint")
        ).alias("authors")
        totals = self.totals.rows()
        totals_with_deltas = totals.union(
            self.roster.changes(label).select("subreddit", author_delta)
        )
        self.totals.replace(
            totals,
            totals_with_deltas.groupBy("subreddit").agg(
                F.sum("authors").alias("authors")
            ),
            label,
        )

    def result(self) -> DataFrame:
        """Return one row per community and window."""
        return self.windows.rows()
