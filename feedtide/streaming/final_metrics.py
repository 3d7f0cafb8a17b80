"""Publish final metrics once per window, without dropping late records.

Each sighting is timestamped with its partition's high watermark (``clock``): the latest arrival time up to
its offset. Watermarks are monotonic, so a late record falls into the window that is open when it is appended,
and a window is complete once every partition's watermark has passed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedtide.functions.times import timestamp_literal, window_start
from feedtide.operators.dedup import POSITION_COLUMNS, get_first_per_key
from feedtide.operators.metrics import (
    METRIC_FIELDS,
    DEFAULT_METRIC_CONFIG,
    MetricConfig,
    metric_pivot_aggregates,
    build_metric_documents,
    compute_window_metrics,
)
from feedtide.operators.ordered import assign_offset_blocks, with_preceding_max
from feedtide.operators.skew import join_lookup_table
from feedtide.scratch import cached
from feedtide.stores.outlets import ConsoleSink
from feedtide.stores.posts import PostStore
from feedtide.stores.spans import DAWN, DUSK
from feedtide.stores.table import NEW_KEY_COLUMN, KeyedTable, new_run_label
from feedtide.streaming.runner import StreamConfig, for_each_batch

_POST_SCHEMA = (
    "id string, arrival_ts timestamp, partition_id bigint, record_offset bigint, title string, author string, "
    "domain string, over_18 boolean, is_original_content boolean, created_utc double, subreddit_subscribers bigint"
)
_DOCUMENT_SCHEMA = (
    "window_start timestamp, window_end timestamp, metric string, metric_value string"
)


class FinalMetrics:
    """Appends seven metric documents for each window as it closes. They are never updated or resent.

    Assumes that micro-batches deliver each partition in offset order, as a topic does. No window closes until
    at least ``partitions`` partitions have delivered a record. If another appears later, its old records count
    toward the earliest open window. ``console`` prints the published documents.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: MetricConfig = DEFAULT_METRIC_CONFIG,
        partitions: int = 1,
        console: ConsoleSink | None = None,
    ) -> None:
        self.published = KeyedTable(
            spark, f"{path}/published", _DOCUMENT_SCHEMA, ["metric", "window_start"]
        )
        self.posts = PostStore(spark, f"{path}/posts", _POST_SCHEMA)
        self.clocks = KeyedTable(
            spark,
            f"{path}/clocks",
            "partition_id bigint, clock timestamp",
            ["partition_id"],
        )
        self.tables = (self.published, self.posts, self.clocks)
        self.rules = rules
        self.partitions = partitions
        self.console = console

    def start(self, sightings: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start publishing. The streaming state counts sightings per id. Stopping does not close open windows."""
        sightings = sightings.select(*self.posts.columns)
        sighting_counts = sightings.groupBy("id").agg(F.count("*").alias("ever"))
        return for_each_batch(
            sightings.unionByName(sighting_counts, allowMissingColumns=True),
            self._take,
            config,
        )

    def finish(self) -> None:
        """Close and publish all windows at end of input. Call only after the stream has caught up and stopped."""
        self._publish(self._open_from(), DUSK, new_run_label("end"))

    def result(self) -> DataFrame:
        """Return one row of typed metric columns per published window."""
        return (
            self.published.read()
            .groupBy("window_start", "window_end")
            .agg(*metric_pivot_aggregates())
        )

    def _take(self, batch_df: DataFrame, batch_id: int, label: str) -> None:
        open_from = self._open_from()
        with cached(batch_df):
            # Materialize the batch to commit the streaming state, even on a retry with nothing left to write.
            batch_df.count()
            sightings = batch_df.filter(F.col("ever").isNull()).drop("ever")
            first_seen_df = get_first_per_key(
                self._by_clock(sightings, open_from),
                ["id"],
                POSITION_COLUMNS,
                F.count("*").alias("now"),
            )
            existing_df = None
            if self.posts.writes() == batch_id:
                # The state covers every stored id. A previously seen post can only move within the open windows.
                existing_df = self.posts.read(open_from)
                first_seen_df = (
                    first_seen_df.join(batch_df.select("id", "ever").dropna(), "id")
                    .join(
                        existing_df.select("id", F.lit(True).alias("open")),
                        "id",
                        "left",
                    )
                    .filter((F.col("ever") == F.col("now")) | F.col("open"))
                )
            with cached(first_seen_df.select(*self.posts.columns)) as candidates:
                self.posts.admit(candidates, label, open_from, existing_df)
            timestamps_df = self.clocks.rows().union(
                sightings.select("partition_id", "arrival_ts")
            )
            self.clocks.upsert(
                timestamps_df.groupBy("partition_id").agg(
                    F.max("clock").alias("clock")
                ),
                label,
            )
        min_watermark_window = F.unix_seconds(
            window_start(F.min("clock"), self.rules.window_seconds)
        )
        closed_until, partition_count = (
            self.clocks.changes(label).agg(min_watermark_window, F.count("*")).first()
        )
        if partition_count >= max(self.partitions, 1) and closed_until > open_from:
            self._publish(open_from, closed_until, label)

    def _by_clock(self, sightings: DataFrame, open_from: int) -> DataFrame:
        """Replace ``arrival_ts`` with the partition's watermark. Each partition is scanned in parallel offset blocks."""
        blocks = assign_offset_blocks(sightings)
        running_max_df = with_preceding_max(
            blocks, ["partition_id"], ["record_offset"], reached=F.col("arrival_ts")
        )
        watermark = F.greatest(
            "arrival_ts", "reached", "clock", timestamp_literal(open_from)
        )
        adjusted_df = join_lookup_table(
            running_max_df, self.clocks.rows(), ["partition_id"], "left"
        ).withColumn("arrival_ts", watermark)
        return adjusted_df.select(*sightings.columns)

    def _open_from(self) -> int:
        """Return the last published window's end in epoch seconds, so one write both publishes and closes a window."""
        return (
            self.published.read()
            .agg(F.coalesce(F.unix_seconds(F.max("window_end")), F.lit(DAWN)))
            .first()[0]
        )

    def _publish(self, start: int, end: int, label: str) -> None:
        if not self.published.has(label):
            documents = build_metric_documents(
                compute_window_metrics(
                    self.posts.read_within([(start, end)]), rules=self.rules
                )
            )
            self.published.upsert(
                documents.withColumn(NEW_KEY_COLUMN, F.lit(True)), label
            )
            if self.console:
                self.console.send_metrics(
                    self.published.changes(label).withColumn("closed", F.lit(True))
                )
