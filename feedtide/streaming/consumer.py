"""The consumer job: reads the topic and writes to the post, metric and quarantine stores."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedtide.operators.decode import (
    QUARANTINE_REASONS,
    HTTP_ERROR_REASONS,
    classify_responses,
)
from feedtide.operators.dedup import POSITION_COLUMNS
from feedtide.session import run_concurrently
from feedtide.sources.topic import Offsets, Topic
from feedtide.stores.layout import Stores
from feedtide.stores.offsets import OffsetStore
from feedtide.stores.outlets import Sink
from feedtide.stores.posts import PostChanges
from feedtide.stores.spans import DAWN, within
from feedtide.stores.table import REMOVED_COLUMN
from feedtide.streaming.first_seen import IS_FIRST_COLUMN, store_first_seen
from feedtide.streaming.runner import StreamConfig
from feedtide.streaming.views.follow import (
    HighWatermark,
    PostView,
    get_first_open_window_start,
)

# Streaming state cannot be repartitioned, so leave room to scale out a stream that starts on few cores.
_PACED_PARTITIONS = 16


@dataclass(frozen=True)
class Consumer:
    """Decodes the topic, drops HTTP errors, stores deduplicated posts, and maintains seven metrics per window.

    ``group``: start from this consumer group's offsets in ``stores.offsets`` and commit progress there.
    ``wall_clock``: use processing time, for topics with unreliable timestamps. It advances once per
    micro-batch, so a backlog is read in small batches, with parallelism based on the number of cores.
    ``with_metrics``: disable to populate only the post store; recompute the metrics before re-enabling.
    ``views``: live views to refresh from the same posts.
    ``outlets``: additional sinks for posts and metrics.
    ``final_after``: skip provisional metrics, and send all seven of a window to the sinks once a record
    arrives this many seconds after its end. Posts that arrive after that are sent as corrections.
    """

    topic: Topic
    stores: Stores
    group: str | None = None
    wall_clock: bool = False
    with_metrics: bool = True
    views: Sequence[PostView] = ()
    outlets: Sequence[Sink] = ()
    final_after: int | None = None

    def start(self, run: StreamConfig) -> StreamingQuery:
        """Start consuming. Writes to the stores are exactly-once across restarts and crashes."""
        spark = self.stores.posts.spark
        outcome = F.col("outcome")
        cores = spark.sparkContext.defaultParallelism
        topic = self.topic.paced(cores) if self.wall_clock else self.topic
        if topic != self.topic:
            # The session's shuffle partitions are sized for full tables, which is too many tasks for small micro-batches.
            run = replace(
                run, max_partitions=run.max_partitions or max(cores, _PACED_PARTITIONS)
            )
        records = classify_responses(
            topic.stream(spark, self._start_offsets(run))
        ).select(
            "id",
            *POSITION_COLUMNS,
            F.when(
                ~outcome.isin(*HTTP_ERROR_REASONS.values()), F.col("record_value")
            ).alias("record_value"),
            F.when(outcome.isin(*QUARANTINE_REASONS), outcome).alias("reason"),
            F.col("arrival_ts").alias("stamped_ts"),
        )
        if self.wall_clock:
            # Spark checkpoints the micro-batch timestamp, so a retry assigns the same value.
            records = records.withColumn("arrival_ts", F.current_timestamp())
        on_change = partial(
            self._after_storing, HighWatermark(spark, f"{run.checkpoint}/clock")
        )
        is_rejected = F.col("reason").isNotNull()
        return store_first_seen(
            records, self.stores.posts, run, on_change, is_rejected, self.wall_clock
        )

    def _start_offsets(self, run: StreamConfig) -> Offsets | None:
        """Return the group's offsets as of this checkpoint's first use. After that, the checkpoint takes precedence."""
        if self.group is None:
            return None
        initial_offsets = OffsetStore(
            self.stores.offsets.spark, f"{run.checkpoint}/start_offsets"
        )
        initial_offsets.upsert(self.stores.offsets.of_group(self.group), "first-start")
        return initial_offsets.positions(self.group)

    def _after_storing(
        self, watermark: HighWatermark, changes: PostChanges, records: DataFrame
    ) -> None:
        rejected_df = (
            records.filter(IS_FIRST_COLUMN)
            .dropna(subset="reason")
            .withColumn("arrival_ts", F.col("stamped_ts"))
        )
        views = [*self.views, self.stores.metrics] if self.with_metrics else self.views
        write_quarantine = partial(
            self.stores.quarantine.upsert, rejected_df, changes.label
        )
        run_concurrently(
            self.stores.posts.spark,
            [write_quarantine, *(partial(view.refresh, changes) for view in views)],
        )
        if self.outlets:
            self._send(watermark, changes)
        if self.group is not None:
            self.stores.offsets.advance(self.group, records, changes.label)

    def _send(self, watermark: HighWatermark, changes: PostChanges) -> None:
        metrics = self.stores.metrics
        documents = metrics.changes(changes.label)
        if self.final_after is not None:
            watermark_times = watermark.advanced(changes.clock)
            sent_until, closed_until = (
                get_first_open_window_start(
                    time, self.final_after, metrics.rules.window_seconds
                )
                for time in watermark_times
            )
            newly_closed_df = metrics.read_within(
                [(sent_until, closed_until)]
            ).withColumn(REMOVED_COLUMN, F.lit(False))
            documents = newly_closed_df.union(
                documents.filter(within("window_start", [(DAWN, sent_until)])).select(
                    *newly_closed_df.columns
                )
            )
        for sink in self.outlets:
            sink.send_posts(changes.rows().filter(~F.col(REMOVED_COLUMN)))
            sink.send_metrics(
                documents.withColumn("closed", F.lit(self.final_after is not None))
            )
        if self.final_after is not None:
            watermark.save(watermark_times[1], changes.label)


def run_deployment(
    ingest: Callable[[Topic, StreamConfig], StreamingQuery],
    consumer: Consumer,
    run: StreamConfig,
) -> None:
    """Run the ingest and consumer jobs until both catch up or, with a trigger interval, until either stops.

    The jobs share only the topic. They checkpoint to the ``ingest`` and ``consumer`` subdirectories of
    the run's checkpoint, so each can also be resumed on its own.
    """
    queries = [ingest(consumer.topic, run.part("ingest"))]
    try:
        if not run.every_seconds:
            queries.pop().awaitTermination()
        queries.append(consumer.start(run.part("consumer")))
        while not any(query.awaitTermination(1) for query in queries):
            continue
    finally:
        for query in queries:
            query.stop()
