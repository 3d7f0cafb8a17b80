"""Queries that stream ``post_sightings`` into a new live view and return its final state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedtide.scratch import new_scratch_path
from feedtide.sources.tables import stream_table
from feedtide.streaming.final_metrics import FinalMetrics
from feedtide.streaming.repeats import ExpiringDedup, LatestPostState
from feedtide.streaming.runner import StreamConfig
from feedtide.streaming.views.authors import AuthorSessions, NewAuthors
from feedtide.streaming.views.communities import LatePosts, Leaderboards, SilenceAlerts
from feedtide.streaming.views.follow import maintain_post_views
from feedtide.streaming.views.links import LinkReposts
from feedtide.streaming.views.summaries import WindowSummaries
from feedtide.streaming.views.windows import ClosedWindows, SlidingMetrics


def stream_closed_windows(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Emit each window's metrics once, ten minutes after it ends, for append-only consumers."""
    return _run_post_view(spark, data_dir, ClosedWindows, folder)


def stream_sliding_metrics(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Compute smoothed metrics per community over a 3,500-second window that slides every 500 seconds."""
    return _run_post_view(spark, data_dir, SlidingMetrics, folder)


def stream_late_posts(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Detect posts arriving long after newer ones in their community, which creation-time windows would miss."""
    return _run_post_view(spark, data_dir, LatePosts, folder)


def stream_running_leaders(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Track the all-time top ten authors and domains per community."""
    return _run_post_view(spark, data_dir, Leaderboards, folder)


def stream_author_sessions(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Sessionize each author's posts to detect flooding that spans tumbling window boundaries."""
    return _run_post_view(spark, data_dir, AuthorSessions, folder)


def stream_silence_alerts(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Alert when a community has no new posts for 30 minutes, since empty windows emit no metrics."""
    return _run_post_view(spark, data_dir, SilenceAlerts, folder)


def stream_new_authors(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Count first-time and returning authors per community and window, with a running total."""
    return _run_post_view(spark, data_dir, NewAuthors, folder)


def stream_link_reposts(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Detect reposts of links posted within the last day, which deduplicating by id doesn't catch."""
    return _run_post_view(spark, data_dir, LinkReposts, folder)


def stream_dedup_expiring(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Deduplicate sightings by id, expiring each id's state one hour after it was last seen."""
    return _run_sighting_view(spark, data_dir, ExpiringDedup, folder)


def stream_latest_post_state(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Track each post's latest state and score change, using the duplicates that the consumer drops."""
    return _run_sighting_view(spark, data_dir, LatestPostState, folder)


def merge_window_summaries(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Roll up incremental window summaries into each community's seven metrics, daily and all-time."""
    return _run_post_view(spark, data_dir, WindowSummaries, folder)


def publish_final_metrics(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Publish each window's seven metrics once, assigning late records to the currently open window."""
    folder = folder or new_scratch_path(spark, "view")
    view = FinalMetrics(spark, folder)
    view.start(
        stream_table(spark, data_dir, "post_sightings"),
        StreamConfig(f"{folder}/checkpoint"),
    ).awaitTermination()
    view.finish()
    return view.result()


def _run_post_view(
    spark: SparkSession, data_dir: str, view_cls: type, folder: str | None
) -> DataFrame:
    folder = folder or new_scratch_path(spark, "view")
    view = view_cls(spark, folder)
    sightings = stream_table(spark, data_dir, "post_sightings")
    maintain_post_views(
        sightings, f"{folder}/posts", [view], StreamConfig(f"{folder}/checkpoint")
    ).awaitTermination()
    return view.result()


def _run_sighting_view(
    spark: SparkSession, data_dir: str, view_cls: type, folder: str | None
) -> DataFrame:
    folder = folder or new_scratch_path(spark, "view")
    view = view_cls(spark, folder)
    view.start(
        stream_table(spark, data_dir, "post_sightings"),
        StreamConfig(f"{folder}/checkpoint"),
    ).awaitTermination()
    return view.result()
