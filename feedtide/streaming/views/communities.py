"""Community views: leaderboards, inactivity alerts and late-arriving posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtide.functions.times import (
    HOUR,
    WINDOW_SECONDS,
    timestamp_literal,
    is_valid_creation_time,
    shift,
    window_start,
)
from feedtide.operators.bursts import pauses
from feedtide.operators.dedup import POSITION_COLUMNS
from feedtide.operators.frequency import explode_field_values, top_k
from feedtide.operators.ordered import assign_balanced_blocks, with_preceding_max
from feedtide.operators.skew import join_lookup_table
from feedtide.scratch import cached
from feedtide.stores.posts import PostChanges
from feedtide.stores.table import NEW_KEY_COLUMN, REMOVED_COLUMN, KeyedTable
from feedtide.streaming.views.follow import HighWatermark

# 9999-01-01 UTC. Sentinel end time for open-ended rows, so that reads of recent data always include them.
_FAR_FUTURE = 253_370_764_800


class Leaderboards:
    """The top authors and domains in each community by all-time post count.

    Counts are stored for every value, ranked or not. Added and retracted posts are applied as deltas, and
    only the changed values are looked up. The new top k is selected from the previous top k and the changed
    values. A leaderboard is fully re-ranked only when the count of one of its entries decreases.
    """

    fields = ("subreddit", "author", "domain")

    def __init__(self, spark: SparkSession, path: str, places: int = 10) -> None:
        group_schema = "subreddit string, field string"
        entry_schema = "field_value string, posts bigint"
        self.counts = KeyedTable(
            spark,
            f"{path}/counts",
            f"{group_schema}, {entry_schema}",
            ["subreddit", "field", "field_value"],
        )
        self.boards = KeyedTable(
            spark,
            f"{path}/boards",
            f"{group_schema}, leader_rank int, {entry_schema}",
            ["subreddit", "field", "leader_rank"],
        )
        self.tables = (self.counts, self.boards)
        self.places = places

    def refresh(self, changes: PostChanges) -> None:
        keys = self.counts.keys
        group_keys = self.counts.keys[:-1]
        field_arrays = {"author": F.array("author"), "domain": F.array("domain")}
        deltas = (
            explode_field_values(
                changes.rows().dropna(subset="subreddit"),
                ["subreddit", REMOVED_COLUMN],
                field_arrays,
            )
            .groupBy(*keys)
            .agg(F.sum(F.when(F.col(REMOVED_COLUMN), -1).otherwise(1)).alias("move"))
            .filter(F.col("move") != 0)
        )
        updated_counts = deltas.join(self.counts.matching(deltas), keys, "left").select(
            *keys,
            (F.col("move") + F.coalesce("posts", F.lit(0))).alias("posts"),
            F.isnull("posts").alias(NEW_KEY_COLUMN),
        )
        self.counts.upsert(
            updated_counts.withColumn(REMOVED_COLUMN, F.col("posts") == 0),
            changes.label,
        )

        existing_boards = changes.touched(self.boards.read(), "subreddit")
        updated_counts = self.counts.changes(changes.label)
        candidates = updated_counts.filter(~F.col(REMOVED_COLUMN)).unionByName(
            existing_boards.join(updated_counts, keys, "left_anti"),
            allowMissingColumns=True,
        )
        groups_to_rerank = (
            existing_boards.join(deltas.filter(F.col("move") < 0), keys, "left_semi")
            .select(*group_keys)
            .distinct()
        )
        if not groups_to_rerank.isEmpty():
            group_counts = join_lookup_table(
                self.counts.rows(), groups_to_rerank, group_keys, "left_semi"
            )
            candidates = (
                candidates.select(*group_counts.columns).union(group_counts).distinct()
            )
        updated_boards = top_k(
            candidates,
            group_keys,
            [F.desc("posts"), "field_value"],
            self.places,
            "leader_rank",
        )
        self.boards.replace(existing_boards, updated_boards, changes.label)

    def result(self) -> DataFrame:
        """Return the current leaderboards."""
        return self.boards.rows()


class SilenceAlerts:
    """Alerts for communities with no new posts for more than ``timeout_seconds``.

    The gap after a community's latest post stays open. Its ``alert_at`` is set as soon as a record
    from any community advances the high watermark past the timeout.
    """

    fields = ("subreddit",)

    def __init__(
        self, spark: SparkSession, path: str, timeout_seconds: int = 1800
    ) -> None:
        schema = "subreddit string, silent_from timestamp, alert_at timestamp, resumed_at timestamp, until timestamp"
        self.pauses = KeyedTable(
            spark, f"{path}/pauses", schema, ["subreddit", "until"], dated_by="until"
        )
        self.clock = HighWatermark(spark, f"{path}/clock")
        self.tables = (self.pauses, self.clock)
        self.patience_seconds = timeout_seconds

    def refresh(self, changes: PostChanges) -> None:
        start = changes.since - self.patience_seconds
        watermark = self.clock.advanced(changes.clock)[1]
        existing_gaps = self.pauses.read(start)
        # A gap that began before ``start`` supplies the preceding post's arrival time, so that post is not reread.
        earlier_gap_starts = existing_gaps.filter(
            F.col("silent_from") < timestamp_literal(start)
        ).select("subreddit", "silent_from")
        posts = (
            changes.posts.read(start)
            .dropna(subset="subreddit")
            .select("subreddit", "arrival_ts")
            .union(earlier_gap_starts)
        )
        deadline = shift("silent_from", self.patience_seconds)
        updated_gaps = pauses(posts, ["subreddit"], self.patience_seconds).withColumns(
            {
                "alert_at": F.when(F.unix_micros(deadline) < watermark, deadline),
                "until": F.coalesce("resumed_at", timestamp_literal(_FAR_FUTURE)),
            }
        )
        self.pauses.replace(existing_gaps, updated_gaps, changes.label)
        self.clock.save(watermark, changes.label)

    def result(self) -> DataFrame:
        """Return the triggered alerts; ``resumed_at`` is null while the community is still inactive."""
        return (
            self.pauses.read()
            .dropna(subset="alert_at")
            .select("subreddit", "silent_from", "alert_at", "resumed_at")
        )


class LatePosts:
    """Splits posts into the ``late`` and ``others`` tables.

    A post is late if it was created more than ``tolerance_seconds`` before its community's event-time high
    watermark (``frontier_utc``), the maximum creation time among earlier arrivals. ``hours`` stores the watermark
    after each hour with posts, valid ``until`` the next such hour, so one row summarizes all earlier posts.
    """

    fields = ("subreddit", "created_utc")

    def __init__(
        self, spark: SparkSession, path: str, tolerance_seconds: int = WINDOW_SECONDS
    ) -> None:
        post_schema = (
            "id string, subreddit string, arrival_ts timestamp, created_utc double"
        )
        keys = ["id", "arrival_ts"]
        hour_schema = "subreddit string, hour_start timestamp, created_utc double, until timestamp"
        self.late = KeyedTable(
            spark,
            f"{path}/late",
            f"{post_schema}, frontier_utc double, seconds_behind double",
            keys,
            "arrival_ts",
        )
        self.others = KeyedTable(
            spark, f"{path}/others", post_schema, keys, "arrival_ts"
        )
        self.hours = KeyedTable(
            spark, f"{path}/hours", hour_schema, ["subreddit", "until"], "until"
        )
        self.tables = (self.late, self.others, self.hours)
        self.tolerance_seconds = tolerance_seconds

    def refresh(self, changes: PostChanges) -> None:
        start = changes.first_window(HOUR)
        posts = changes.posts.read(start).select("id", *POSITION_COLUMNS, *self.fields)
        existing_hours = self.hours.read(start)
        watermarks = existing_hours.select(
            "subreddit", F.col("hour_start").alias("arrival_ts"), "created_utc"
        )
        posts = posts.unionByName(
            watermarks.filter(F.col("arrival_ts") < timestamp_literal(start)),
            allowMissingColumns=True,
        )
        is_eligible = (
            is_valid_creation_time("created_utc") & F.col("subreddit").isNotNull()
        )
        event_time = F.when(is_eligible, F.col("created_utc"))
        blocks = assign_balanced_blocks(posts, ["subreddit"], POSITION_COLUMNS)
        posts_with_lateness = (
            with_preceding_max(
                blocks, ["subreddit"], POSITION_COLUMNS, frontier_utc=event_time
            )
            .dropna(subset="id")
            .withColumn("seconds_behind", F.col("frontier_utc") - event_time)
        )
        is_late = F.coalesce(
            F.col("seconds_behind") > self.tolerance_seconds, F.lit(False)
        )
        with cached(posts_with_lateness):
            self.late.replace(
                self.late.read(start),
                posts_with_lateness.filter(is_late),
                changes.label,
            )
            self.others.replace(
                self.others.read(start),
                posts_with_lateness.filter(~is_late),
                changes.label,
            )
        window_spec = Window.partitionBy("subreddit").orderBy("hour_start")
        valid_until = F.coalesce(
            F.lead("hour_start").over(window_spec), timestamp_literal(_FAR_FUTURE)
        )
        updated_hours = (
            posts.filter(is_eligible)
            .groupBy("subreddit", window_start("arrival_ts", HOUR).alias("hour_start"))
            .agg(F.max("created_utc").alias("created_utc"))
            .withColumns(
                {
                    "created_utc": F.max("created_utc").over(window_spec),
                    "until": valid_until,
                }
            )
        )
        self.hours.replace(existing_hours, updated_hours, changes.label)

    def result(self) -> DataFrame:
        """Return the late posts."""
        return self.late.rows()
