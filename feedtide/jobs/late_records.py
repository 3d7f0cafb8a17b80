"""Load post observations in batches and recompute the windows affected by late records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtide.functions.times import WINDOW_SECONDS, shift, window_start
from feedtide.operators.dedup import POSITION_COLUMNS, first_seen
from feedtide.operators.ordered import assign_offset_blocks, with_preceding_max
from feedtide.scratch import cached, materialize
from feedtide.stores.metrics import MetricStore
from feedtide.stores.posts import PostChanges, PostStore
from feedtide.stores.table import REMOVED_COLUMN, new_run_label


def split_late(
    observations: DataFrame, tolerance_seconds: int = WINDOW_SECONDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``observations`` into on-time and late records.

    A record is late if an earlier offset in its partition has a timestamp more than ``tolerance_seconds`` after its own.
    """
    blocks = assign_offset_blocks(observations.select(*POSITION_COLUMNS).distinct())
    running_max = with_preceding_max(
        blocks, ["partition_id"], ["record_offset"], reached=F.col("arrival_ts")
    )
    late_positions = running_max.filter(
        F.col("reached") > shift("arrival_ts", tolerance_seconds)
    )
    late_positions = materialize(
        late_positions.select(*POSITION_COLUMNS), "late-positions"
    )
    return observations.join(
        late_positions, list(POSITION_COLUMNS), "left_anti"
    ), observations.join(late_positions, list(POSITION_COLUMNS), "left_semi")


def upsert_observations(
    observations: DataFrame, post_store: PostStore, metric_store: MetricStore
) -> DataFrame:
    """Upsert ``observations`` into both stores, recomputing metrics for affected windows only.

    Returns the ``window_start`` of every window whose set of post ids changed.
    """
    label = new_run_label("load")
    with cached(first_seen(observations)) as candidates:
        if changes := PostChanges.spanning(candidates, post_store, label):
            post_store.admit(candidates, label, changes.since)
            metric_store.refresh(changes)
    return (
        post_store.changes(label)
        .groupBy(
            window_start("arrival_ts", metric_store.rules.window_seconds).alias(
                "window_start"
            ),
            "id",
        )
        .agg(F.sum(F.when(F.col(REMOVED_COLUMN), -1).otherwise(1)).alias("gained"))
        .filter(F.col("gained") != 0)
        .select("window_start")
        .distinct()
    )
