"""Gap-based sessionization: group each key's events into bursts, splitting when inactivity exceeds a given gap.

Events in the same gap-sized time slot always belong to the same burst. Events are therefore
pre-aggregated into one span per key and slot, and only the spans are sorted. Each key contributes
at most one row per slot, regardless of its event count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtide.functions.times import shift, window_start


def slot_spans(
    events: DataFrame, keys: Sequence[str], gap_seconds: int, *extra_aggs: Column
) -> DataFrame:
    """Return the first and last arrival times (``first_at``, ``last_at``) per key and ``slot``."""
    return events.groupBy(
        *keys, window_start("arrival_ts", gap_seconds).alias("slot")
    ).agg(
        F.min("arrival_ts").alias("first_at"),
        F.max("arrival_ts").alias("last_at"),
        *extra_aggs,
    )


def with_burst_start(
    spans: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Add ``burst_start``, the first arrival time of the burst containing each span. Spans may overlap."""
    window_spec = Window.partitionBy(*keys).orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_burst = F.coalesce(
        F.col("first_at") > shift(max_previous_end, gap_seconds), F.lit(True)
    )
    return spans.withColumn(
        "burst_start", F.when(is_new_burst, F.col("first_at"))
    ).withColumn("burst_start", F.max("burst_start").over(window_spec))


def pauses(events: DataFrame, keys: Sequence[str], gap_seconds: int) -> DataFrame:
    """Return the idle period after each burst: ``silent_from`` to ``resumed_at`` (null after a key's last event)."""
    next_start = F.lead("first_at").over(Window.partitionBy(*keys).orderBy("slot"))
    return (
        slot_spans(events, keys, gap_seconds)
        .select(
            *keys, F.col("last_at").alias("silent_from"), next_start.alias("resumed_at")
        )
        .filter(
            F.col("resumed_at").isNull()
            | (F.col("resumed_at") > shift("silent_from", gap_seconds))
        )
    )
