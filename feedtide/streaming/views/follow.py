"""Maintain multiple views from a single sightings stream."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedtide.functions.times import MICROS, WINDOW_SECONDS
from feedtide.operators.dedup import POSITION_COLUMNS
from feedtide.session import run_concurrently
from feedtide.stores.posts import PostChanges, PostStore
from feedtide.stores.spans import DAWN
from feedtide.stores.table import KeyedTable
from feedtide.streaming.first_seen import store_first_seen
from feedtide.streaming.runner import StreamConfig


class PostView(Protocol):
    """A materialized view derived from the post columns listed in ``fields``."""

    fields: Sequence[str]

    def refresh(self, changes: PostChanges) -> None:
        """Apply one batch of post changes. On a retry, complete any unfinished writes."""


def maintain_post_views(
    sightings: DataFrame,
    post_path: str,
    views: Sequence[PostView],
    config: StreamConfig,
) -> StreamingQuery:
    """Deduplicate sightings once, store the fields that ``views`` need at ``post_path``, and refresh each view."""
    sightings = sightings.select(
        "id",
        *POSITION_COLUMNS,
        *sorted({name for view in views for name in view.fields}),
    )

    def refresh_views(changes: PostChanges, _: DataFrame) -> None:
        run_concurrently(
            sightings.sparkSession, [partial(view.refresh, changes) for view in views]
        )

    post_store = PostStore(sightings.sparkSession, post_path, sightings.schema)
    return store_first_seen(sightings, post_store, config, refresh_views)


def get_first_open_window_start(
    watermark_micros: int | None,
    grace_seconds: int,
    window_seconds: int = WINDOW_SECONDS,
) -> int:
    """Return the start, in epoch seconds, of the earliest window whose grace period has not expired."""
    return (
        DAWN
        if watermark_micros is None
        else (watermark_micros // MICROS - grace_seconds)
        // window_seconds
        * window_seconds
    )


class HighWatermark(KeyedTable):
    """The latest arrival time that a view has seen, in epoch microseconds. It never decreases."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, "id bigint, micros bigint", ["id"])

    def time(self) -> int | None:
        """Return the stored watermark, or None before the first record."""
        return self.read().first().micros if self.writes() else None

    def advanced(self, micros: int) -> tuple[int | None, int]:
        """Return the stored watermark and its value after an arrival at ``micros``, without saving it."""
        previous = self.time()
        return previous, micros if previous is None else max(previous, micros)

    def save(self, micros: int, label: str) -> None:
        """Persist a new watermark."""
        self.upsert(
            self.spark.range(0, 1, 1, 1).withColumn("micros", F.lit(micros)), label
        )
