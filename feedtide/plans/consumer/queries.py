"""Queries that populate the stores and report on their contents."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.times import WINDOW_SECONDS
from feedtide.jobs.accounts import reconcile_polls
from feedtide.jobs.backfill import backfill
from feedtide.jobs.takeover import import_installation, reconcile_migration
from feedtide.operators.metrics import METRICS, DEFAULT_METRIC_CONFIG, MetricConfig
from feedtide.scratch import new_scratch_path
from feedtide.sources.replies import polls_to_records
from feedtide.sources.tables import read_table, stream_table, get_table_glob
from feedtide.sources.topic import (
    FolderTopic,
    is_at_or_after_offsets,
    get_partition_offset,
)
from feedtide.stores.layout import Stores
from feedtide.stores.metrics import MetricStore
from feedtide.stores.offsets import DEFAULT_GROUP, get_latest_commits
from feedtide.streaming.consumer import Consumer, run_deployment
from feedtide.streaming.ingest import publish
from feedtide.streaming.runner import StreamConfig
from feedtide.streaming.views.follow import maintain_post_views


def consume_topic(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Run the consumer over the topic and return the seven stored metrics for each window."""
    stores, stream_config = _open_stores(spark, folder)
    Consumer(_open_topic(data_dir), stores).start(stream_config).awaitTermination()
    return stores.metrics.windows().select("window_start", "window_end", *METRICS)


def wall_clock_window_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Compute the seven metrics over processing-time windows; a backlog spans as many windows as it takes to read."""
    stores, stream_config = _open_stores(spark, folder, MetricConfig(window_seconds))
    Consumer(_open_topic(data_dir), stores, wall_clock=True).start(
        stream_config
    ).awaitTermination()
    return stores.metrics.windows().select(
        "window_start", "window_end", "posts", *METRICS
    )


def store_new_posts(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Run the consumer without metrics and return the stored posts, one flat document per post."""
    stores, stream_config = _open_stores(spark, folder)
    Consumer(_open_topic(data_dir), stores, with_metrics=False).start(
        stream_config
    ).awaitTermination()
    fields = F.col("fields")
    nested_fields = F.col("nested_fields")
    return (
        stores.posts.read()
        .withColumn("fields", F.from_json("doc", "map<string,string>"))
        .select(
            "id",
            "arrival_ts",
            "doc",
            F.size(fields).alias("field_count"),
            F.size(
                F.filter(nested_fields, lambda name: fields[name].startswith("["))
            ).alias("array_count"),
            *(
                F.when(~F.array_contains(nested_fields, name), fields[name]).alias(name)
                for name in ("author", "over_18")
            ),
        )
    )


def store_metric_documents(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Stream decoded sightings into the metric store and return its documents, seven per window."""
    folder = folder or new_scratch_path(spark, "metrics")
    metric_store = MetricStore(spark, f"{folder}/metrics")
    sightings = stream_table(spark, data_dir, "post_sightings")
    maintain_post_views(
        sightings,
        f"{folder}/posts",
        [metric_store],
        StreamConfig(f"{folder}/checkpoint"),
    ).awaitTermination()
    is_text = F.col("metric").isin(
        [name for name, dtype in METRICS.items() if dtype == "string"]
    )
    return metric_store.read().select(
        "window_start",
        "window_end",
        "metric",
        F.when(is_text, F.col("metric_value")).alias("text_value"),
        F.when(~is_text, F.col("metric_value")).cast("double").alias("number_value"),
    )


def poll_to_stores(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Run ingestion and the consumer together, then reconcile the outcome of every poll by window."""
    folder = folder or new_scratch_path(spark, "deployment")
    stores, stream_config = _open_stores(spark, folder)
    topic = FolderTopic(f"{folder}/topic")
    poll_records = polls_to_records(stream_table(spark, data_dir, "poll_responses"))
    run_deployment(
        partial(publish, poll_records), Consumer(topic, stores), stream_config
    )
    return reconcile_polls(
        polls_to_records(read_table(spark, data_dir, "poll_responses")),
        topic.read(spark),
        stores,
    )


def resume_from_group_offsets(
    spark: SparkSession, data_dir: str, *, group: str = DEFAULT_GROUP
) -> DataFrame:
    """Resume from a consumer group's committed offsets and report records read and posts stored per partition."""
    stores, stream_config = _open_stores(spark)
    stores.offsets.upsert(
        get_latest_commits(read_table(spark, data_dir, "group_offsets")), "import"
    )
    start_offsets = stores.offsets.positions(group)
    Consumer(_open_topic(data_dir), stores, group=group, with_metrics=False).start(
        stream_config
    ).awaitTermination()

    read_counts = (
        read_table(spark, data_dir, "topic_records")
        .groupBy("partition_id")
        .agg(
            F.count_distinct(
                F.when(is_at_or_after_offsets(start_offsets), F.col("record_offset"))
            ).alias("records")
        )
    )
    stored_counts = (
        stores.posts.read().groupBy("partition_id").agg(F.count("*").alias("new_posts"))
    )
    return (
        read_counts.join(stored_counts, "partition_id", "left")
        .join(stores.offsets.of_group(group), "partition_id", "left")
        .fillna(0, "new_posts")
        .select(
            "partition_id",
            get_partition_offset(start_offsets).alias("start_offset"),
            "records",
            "new_posts",
            "next_offset",
        )
    )


def migrate_legacy_installation(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    group: str = DEFAULT_GROUP,
) -> DataFrame:
    """Import a legacy installation, resume consuming, and report known, new and lost posts per partition."""
    stores, stream_config = _open_stores(spark, folder)
    load_table = partial(read_table, spark, data_dir)
    start_offsets = import_installation(
        stores, group, load_table("group_offsets"), load_table("stored_posts")
    )
    Consumer(_open_topic(data_dir), stores, group=group).start(
        stream_config
    ).awaitTermination()
    return reconcile_migration(
        load_table("topic_records"), stores, group, start_offsets
    )


def backfill_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the post and metric stores from the whole topic in one batch and return a daily summary."""
    stores = Stores.under(spark, new_scratch_path(spark, "backfill"))
    backfill(read_table(spark, data_dir, "topic_records"), stores)
    daily_posts = (
        stores.posts.read()
        .groupBy("day")
        .agg(F.count("*").alias("posts"), F.count_distinct("author").alias("authors"))
    )
    daily_metrics = (
        stores.metrics.windows()
        .groupBy("day")
        .agg(
            F.sum("metric_docs").alias("metric_docs"),
            F.max("percentage_18plus").alias("max_percentage_18plus"),
        )
    )
    return daily_posts.join(daily_metrics, "day", "full").fillna(
        0, ["posts", "authors", "metric_docs"]
    )


def _open_topic(data_dir: str) -> FolderTopic:
    return FolderTopic(get_table_glob(data_dir, "topic_records"))


def _open_stores(
    spark: SparkSession,
    folder: str | None = None,
    metric_config: MetricConfig = DEFAULT_METRIC_CONFIG,
) -> tuple[Stores, StreamConfig]:
    folder = folder or new_scratch_path(spark, "consumer")
    return Stores.under(spark, folder, metric_config), StreamConfig(
        f"{folder}/checkpoint"
    )
