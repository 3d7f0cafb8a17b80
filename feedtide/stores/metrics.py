"""The metric store: one document for each window and metric."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.times import window_start
from feedtide.operators.accumulators import (
    COUNTS_SCHEMA,
    TOTALS_SCHEMA,
    finalize_metrics,
    merge_counts,
    merge_totals,
    value_counts,
    window_totals,
)
from feedtide.operators.metrics import (
    METRIC_FIELDS,
    DEFAULT_METRIC_CONFIG,
    MetricConfig,
    metric_pivot_aggregates,
    build_metric_documents,
    compute_window_metrics,
)
from feedtide.operators.skew import join_lookup_table
from feedtide.scratch import cached
from feedtide.session import run_concurrently
from feedtide.stores.posts import PostChanges, PostStore
from feedtide.stores.spans import DAWN, DUSK, Spans, covering_spans, within
from feedtide.stores.table import (
    NEW_KEY_COLUMN,
    REMOVED_COLUMN,
    KeyedTable,
    new_run_label,
)

_SCHEMA = "window_start timestamp, window_end timestamp, posts bigint, metric string, metric_value string"


class MetricStore(KeyedTable):
    """Stores seven documents per non-empty window, each with a string value, the window bounds and the write time.

    Documents are replaced when posts arrive in an open window or a late record changes a past window.
    Each window's accumulators are stored alongside them: its ``totals``, and its ``counts`` as one delta
    per write. Most windows from an initial load or a backfill never change again, so their accumulators
    are created lazily on the first update.
    """

    fields = METRIC_FIELDS

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: MetricConfig = DEFAULT_METRIC_CONFIG,
    ) -> None:
        super().__init__(
            spark, path, _SCHEMA, ["window_start", "metric"], dated_by="window_start"
        )
        count_keys = ["window_start", "part", "field", "field_value"]
        self.counts = KeyedTable(
            spark,
            f"{self.path}/counts",
            f"{COUNTS_SCHEMA}, part string",
            count_keys,
            "window_start",
        )
        self.totals = KeyedTable(
            spark,
            f"{self.path}/totals",
            TOTALS_SCHEMA,
            ["window_start"],
            "window_start",
        )
        self.rules = rules

    def refresh(self, changes: PostChanges) -> None:
        """Merge the changed posts into their windows, and delete any windows left empty.

        Stored posts are read only to initialize a window's accumulators or, without the text columns,
        to recompute the totals of a window that had a post removed.
        """
        label = changes.label
        if changes.posts.writes() == 1:
            self.rebuild(changes.rows(), [(DAWN, DUSK)], label)
        elif not self.totals.has(label):
            changed_spans, removal_spans, uninitialized_spans = self._changed_windows(
                changes
            )
            previous_totals = self.totals.read_within(changed_spans).select(
                *self.totals.columns
            )
            # Spark does not coalesce small partitions of cached DataFrames, and several jobs read these.
            num_partitions = self.spark.sparkContext.defaultParallelism
            with (
                cached(
                    self._new_counts(changes, uninitialized_spans).coalesce(
                        num_partitions
                    )
                ) as count_deltas,
                cached(
                    self._new_totals(
                        changes, previous_totals, [*removal_spans, *uninitialized_spans]
                    ).coalesce(num_partitions)
                ) as totals,
            ):
                metrics = finalize_metrics(
                    totals,
                    self._old_counts(changed_spans, label).unionByName(count_deltas),
                    self.rules,
                )
                count_rows = count_deltas.withColumns(
                    {"part": F.lit(label), NEW_KEY_COLUMN: F.lit(True)}
                )
                write_metrics = partial(
                    self.replace,
                    self.read_within(changed_spans),
                    build_metric_documents(metrics),
                    label,
                )
                run_concurrently(
                    self.spark,
                    [write_metrics, partial(self.counts.upsert, count_rows, label)],
                )
                # Write the totals last, since they mark which windows have accumulators.
                self.totals.replace(previous_totals, totals, label)

    def rebuild(self, posts: DataFrame, spans: Spans, label: str) -> None:
        """Recompute the windows that start within ``spans``. ``posts`` must include every post in those windows."""
        if self.totals.writes():
            self.totals.upsert(
                self.totals.read_within(spans).withColumn(REMOVED_COLUMN, F.lit(True)),
                label,
            )
        documents = build_metric_documents(
            compute_window_metrics(posts, rules=self.rules)
        ).filter(within("window_start", spans))
        self.replace(self.read_within(spans), documents, label)

    def redo(
        self, posts: DataFrame, window_starts: DataFrame, spans: Spans, label: str
    ) -> None:
        """Recompute the windows in ``window_starts`` from their ``posts``, and drop their accumulators.

        Only ``spans`` are scanned for existing rows.
        """

        def read_existing(table: KeyedTable) -> DataFrame:
            return join_lookup_table(
                table.read_within(spans), window_starts, ["window_start"], "left_semi"
            )

        for table in (self.totals, self.counts):
            if table.writes():
                table.upsert(
                    read_existing(table).withColumn(REMOVED_COLUMN, F.lit(True)), label
                )
        self.replace(
            read_existing(self),
            build_metric_documents(compute_window_metrics(posts, rules=self.rules)),
            label,
        )

    def remeasure(self, post_store: PostStore, since: int | None = None) -> None:
        """Recompute all windows from the stored posts, or only those starting at or after ``since`` (epoch seconds)."""
        self.rebuild(
            post_store.read(since),
            [(DAWN if since is None else since, DUSK)],
            new_run_label("remeasure"),
        )

    def windows(self) -> DataFrame:
        """Pivot to one typed row per window, with ``posts``, the seven metrics and the ``metric_docs`` count."""
        return (
            self.read()
            .groupBy("day", "window_start", "window_end", "posts")
            .agg(*metric_pivot_aggregates(), F.count("*").alias("metric_docs"))
        )

    def _windowed(self, posts: DataFrame) -> DataFrame:
        return posts.withColumn(
            "window_start", window_start("arrival_ts", self.rules.window_seconds)
        )

    def _changed_windows(self, changes: PostChanges) -> list[Spans]:
        """Return spans covering all changed windows, those with removed posts, and those without accumulators."""
        window_seconds = self.rules.window_seconds
        changed = self._windowed(changes.rows())
        uninitialized = changed.join(
            self.totals.read(changes.first_window(window_seconds)),
            "window_start",
            "left_anti",
        )
        get_spans = partial(
            covering_spans,
            first="arrival_ts",
            last="arrival_ts",
            step=window_seconds,
            extent=changes.extent,
        )
        return run_concurrently(
            self.spark,
            [
                partial(get_spans, df)
                for df in (changed, changed.filter(REMOVED_COLUMN), uninitialized)
            ],
        )

    def _old_counts(self, spans: Spans, label: str) -> DataFrame:
        return (
            self.counts.read_within(spans)
            .filter(F.col("part") != label)
            .drop("part", "saved_at", "day")
        )

    def _new_counts(self, changes: PostChanges, rebuild_spans: Spans) -> DataFrame:
        """Compute the count deltas. Within ``rebuild_spans``, recount all posts and subtract any stale counts."""
        changed = self._windowed(changes.rows()).filter(
            ~within("window_start", rebuild_spans)
        )
        retractions = self._old_counts(rebuild_spans, changes.label).withColumn(
            "occurrences", -F.col("occurrences")
        )
        rebuild_deltas = value_counts(
            self._windowed(changes.posts.read_within(rebuild_spans))
        ).unionByName(retractions)
        return merge_counts(
            value_counts(
                changed, F.when(F.col(REMOVED_COLUMN), -1).otherwise(1)
            ).unionByName(rebuild_deltas)
        )

    def _new_totals(
        self, changes: PostChanges, previous_totals: DataFrame, rebuild_spans: Spans
    ) -> DataFrame:
        """Merge the changes into ``previous_totals``. Within ``rebuild_spans``, recompute from the stored posts."""
        is_incremental = ~within("window_start", rebuild_spans)
        added = self._windowed(changes.rows()).filter(is_incremental)
        stored = self._windowed(changes.posts.read_within(rebuild_spans))
        totals = window_totals(added.unionByName(stored, allowMissingColumns=True))
        return merge_totals(previous_totals.filter(is_incremental).unionByName(totals))
