"""Redact authors and titles that were deleted at the source after the post was stored."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtide.functions.times import window_start
from feedtide.operators.documents import update_document_fields
from feedtide.operators.skew import join_lookup_table
from feedtide.scratch import materialize
from feedtide.session import run_concurrently
from feedtide.stores.metrics import MetricStore
from feedtide.stores.posts import PostChanges, PostStore
from feedtide.stores.spans import covering_spans
from feedtide.stores.table import new_run_label

# Placeholders that the source returns for deleted values.
DELETION_MARKERS = {"author": "[deleted]", "title": "[removed]"}


@dataclass(frozen=True)
class ErasureResult:
    """Result of an erasure. ``windows`` has ``authors_erased`` and ``titles_erased`` counts per affected window.

    ``stale_folders`` were written by earlier runs and are no longer read, but may still contain
    deleted values. The erasure is complete only once the owner of the stores has deleted them.
    """

    windows: DataFrame
    stale_folders: list[str]


def erase_withdrawn(
    observations: DataFrame, post_store: PostStore, metric_store: MetricStore
) -> ErasureResult:
    """Apply deletion markers from any observation of a stored post, and recompute metrics for affected windows.

    Both stores are then compacted to drop earlier row versions. The operation is idempotent,
    and rerunning it completes an interrupted erasure.
    """
    label = new_run_label("erase")
    window_seconds = metric_store.rules.window_seconds
    window = window_start("arrival_ts", window_seconds)
    redacted_posts = materialize(
        _get_redacted_posts(observations, post_store.rows()), "erased"
    )
    window_counts = redacted_posts.groupBy(window.alias("window_start")).agg(
        *(
            F.count(F.col("markers")[name]).alias(f"{name}s_erased")
            for name in DELETION_MARKERS
        )
    )
    if changes := PostChanges.spanning(redacted_posts, post_store, label):
        time_ranges = covering_spans(
            redacted_posts, "arrival_ts", "arrival_ts", window_seconds, changes.extent
        )
        window_starts = window_counts.select("window_start")
        candidates = post_store.read_within(time_ranges).withColumn(
            "window_start", window
        )
        affected = join_lookup_table(
            candidates, window_starts, ["window_start"], "left_semi"
        )
        # Write the posts last, because a retry uses them to determine the remaining work.
        metric_store.redo(
            _apply_deletion_markers(
                affected.join(redacted_posts.select("id", "markers"), "id", "left")
            ),
            window_starts,
            time_ranges,
            label,
        )
        post_store.upsert(redacted_posts, label)
    stale_by_table = run_concurrently(
        post_store.spark,
        [
            table.purge
            for table in (
                post_store,
                metric_store,
                metric_store.counts,
                metric_store.totals,
            )
        ],
    )
    return ErasureResult(
        window_counts, [folder for folders in stale_by_table for folder in folders]
    )


def _get_redacted_posts(observations: DataFrame, posts: DataFrame) -> DataFrame:
    """Return the redacted version of each changed post, with a map of its newly applied ``markers``."""
    marker_exprs = {
        name: F.when(F.col(name) == marker, marker)
        for name, marker in DELETION_MARKERS.items()
    }
    deletions = (
        observations.filter(F.coalesce(*marker_exprs.values()).isNotNull())
        .groupBy("id")
        .agg(
            F.struct(
                *(F.max(marker).alias(name) for name, marker in marker_exprs.items())
            ).alias("shown")
        )
    )
    new_markers = F.array(
        *(F.nullif(F.col("shown")[name], F.col(name)) for name in DELETION_MARKERS)
    )
    marker_map = F.map_filter(
        F.map_from_arrays(F.lit(list(DELETION_MARKERS)), new_markers),
        lambda _, marker: marker.isNotNull(),
    )
    redacted_posts = _apply_deletion_markers(
        posts.join(deletions, "id").select(*posts.columns, marker_map.alias("markers"))
    )
    redacted_posts = redacted_posts.filter(F.size("markers") > 0)
    return (
        update_document_fields(redacted_posts, F.col("markers"))
        if "doc" in posts.columns
        else redacted_posts
    )


def _apply_deletion_markers(posts: DataFrame) -> DataFrame:
    return posts.withColumns(
        {name: F.coalesce(F.col("markers")[name], name) for name in DELETION_MARKERS}
    )
