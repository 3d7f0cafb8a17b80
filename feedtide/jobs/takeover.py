"""Migrate from a legacy installation and report the posts it missed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedtide.operators.decode import classify_responses
from feedtide.operators.dedup import position
from feedtide.sources.topic import is_at_or_after_offsets, get_partition_offset
from feedtide.stores.layout import Stores
from feedtide.stores.offsets import get_latest_commits, collect_partition_offsets
from feedtide.stores.posts import is_imported
from feedtide.stores.table import new_run_label


def import_installation(
    stores: Stores, group: str, commits: DataFrame, stored_posts: DataFrame
) -> dict[int, int]:
    """Import an exported post store and a consumer group's latest commits, and return the committed offsets.

    Consumers in that group then skip the imported posts. The import is idempotent: rerunning it neither
    creates duplicates nor rewinds offsets.
    """
    run_label = new_run_label("import")
    latest_commits = get_latest_commits(commits).filter(
        F.col("consumer_group") == group
    )
    stores.posts.adopt(stored_posts, run_label)
    stores.offsets.advance(
        group,
        latest_commits.withColumn("last_offset", F.col("next_offset") - 1),
        run_label,
    )
    return collect_partition_offsets(latest_commits)


def reconcile_migration(
    records: DataFrame, stores: Stores, group: str, start_offsets: Mapping[int, int]
) -> DataFrame:
    """Return reconciliation counts per partition of ``records`` after ``group`` has resumed from ``start_offsets``.

    ``known_records`` counts consumed records containing an imported post; ``new_posts`` counts posts stored from
    the partition; ``lost_posts`` counts posts first seen there before the start offset that are in neither store.
    """
    occurrences = (
        classify_responses(records)
        .groupBy("id", "partition_id")
        .agg(
            F.count_distinct(
                F.when(is_at_or_after_offsets(start_offsets), F.col("record_offset"))
            ).alias("read"),
            F.min(position()).alias("first"),
        )
        .withColumn(
            "is_first", F.col("first") == F.min("first").over(Window.partitionBy("id"))
        )
    )
    stored_posts = stores.posts.rows().select(
        "id", is_imported().alias("imported"), F.col("partition_id").alias("origin")
    )
    imported = F.col("imported")
    counts = (
        occurrences.join(stored_posts, "id", "left")
        .groupBy(
            "partition_id", get_partition_offset(start_offsets).alias("start_offset")
        )
        .agg(
            F.sum(F.when(imported, F.col("read")).otherwise(0)).alias("known_records"),
            F.count_if(F.col("origin") == F.col("partition_id")).alias("new_posts"),
            F.count_if(
                F.col("id").isNotNull() & imported.isNull() & F.col("is_first")
            ).alias("lost_posts"),
        )
    )
    return counts.join(
        stores.offsets.of_group(group).select("partition_id", "next_offset"),
        "partition_id",
        "left",
    )
