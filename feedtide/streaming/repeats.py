"""Streams that process repeated sightings of a post, unlike the consumer, which keeps only the first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedtide.functions.times import HOUR
from feedtide.operators.bursts import slot_spans, with_burst_start
from feedtide.operators.dedup import POSITION_COLUMNS
from feedtide.scratch import cached
from feedtide.stores.table import KeyedTable
from feedtide.streaming.runner import StreamConfig, for_each_batch, upsert_stream


class LatestPostState:
    """Maintains the latest state of each post. An older sighting never overwrites a newer one."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            "id string, title string, author string, over_18 boolean, score bigint, num_comments bigint, "
            "first_seen timestamp, last_seen timestamp, score_change bigint"
        )
        self.states = KeyedTable(spark, f"{path}/states", schema, ["id"])
        self.tables = (self.states,)

    def start(self, sightings: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start upserting post state. Only min and max aggregates are used, so redeliveries have no effect."""
        state_columns = ("title", "author", "over_18", "score", "num_comments")
        first_last_df = sightings.groupBy("id").agg(
            F.min(F.struct(*POSITION_COLUMNS, "score")).alias("first"),
            F.max(F.struct(*POSITION_COLUMNS, *state_columns)).alias("last"),
        )
        updates_df = first_last_df.select(
            "id",
            *(f"last.{name}" for name in state_columns),
            F.col("first.arrival_ts").alias("first_seen"),
            F.col("last.arrival_ts").alias("last_seen"),
            F.try_subtract("last.score", "first.score").alias("score_change"),
        )
        return upsert_stream(updates_df, self.states, config)

    def result(self) -> DataFrame:
        """Return the latest state of each post."""
        return self.states.rows()


class ExpiringDedup:
    """Deduplicates with a sliding TTL: emits a sighting unless its id was seen in the preceding ``ttl_seconds``.

    There is no streaming state to grow. Each emitted row records when its id was last seen, and lookups
    read only rows last seen within the TTL (one hour by default). ``dropDuplicatesWithinWatermark`` is
    unsuitable because it measures from an id's first sighting instead of its last, and it drops late rows.
    Here, a late row is deduplicated as of its own arrival time.
    """

    _PASSED = (*POSITION_COLUMNS, "title", "subreddit_subscribers")

    def __init__(self, spark: SparkSession, path: str, ttl_seconds: int = HOUR) -> None:
        schema = (
            "id string, arrival_ts timestamp, partition_id bigint, record_offset bigint, "
            "title string, subreddit_subscribers bigint, last_at timestamp"
        )
        self.passes = KeyedTable(
            spark, f"{path}/passes", schema, ["id", "last_at"], dated_by="last_at"
        )
        self.tables = (self.passes,)
        self.memory_seconds = ttl_seconds

    def start(self, sightings: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start deduplicating a stream of sightings."""
        return for_each_batch(
            sightings.select("id", *self._PASSED), self._absorb, config
        )

    def remembered(self, as_of: int) -> DataFrame:
        """Return the emitted rows whose TTL has not expired at ``as_of`` (epoch seconds)."""
        return self.passes.read(as_of - self.memory_seconds)

    def result(self) -> DataFrame:
        """Return the deduplicated sightings."""
        return self.passes.read().select("id", *self._PASSED)

    def _absorb(self, batch_df: DataFrame, _: int, label: str) -> None:
        record = F.struct(*self._PASSED)
        spans = slot_spans(
            batch_df, ["id"], self.memory_seconds, F.min(record).alias("passed")
        ).drop("slot")
        with cached(spans):
            since = spans.agg(F.unix_seconds(F.min("first_at"))).first()[0]
            if since is None:
                return
            existing_df = self.remembered(since).join(spans, "id", "left_semi")
            existing_spans = existing_df.select(
                "id",
                F.col("arrival_ts").alias("first_at"),
                "last_at",
                record.alias("passed"),
            )
            merged_df = (
                with_burst_start(
                    existing_spans.unionByName(spans), ["id"], self.memory_seconds
                )
                .groupBy("id", "burst_start")
                .agg(F.min("passed").alias("passed"), F.max("last_at").alias("last_at"))
            )
            self.passes.replace(
                existing_df, merged_df.select("id", "passed.*", "last_at"), label
            )
