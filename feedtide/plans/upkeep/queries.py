"""Queries that update the stores and read the ``stored_posts`` and ``stored_metrics`` exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.functions.times import utc_date
from feedtide.jobs.erasure import erase_withdrawn
from feedtide.jobs.export import FolderCollection, export_posts, profile_fields
from feedtide.jobs.late_records import upsert_observations, split_late
from feedtide.jobs.merge import merge_posts, read_document_store
from feedtide.operators.decode import decode_records
from feedtide.operators.dedup import first_seen
from feedtide.operators.documents import get_first_documents, parse_typed_documents
from feedtide.operators.metrics import (
    METRIC_FIELDS,
    METRICS,
    get_latest_metric_documents,
    metric_pivot_aggregates,
)
from feedtide.scratch import new_scratch_path, write_table
from feedtide.sources.tables import read_sightings, read_table, stream_table
from feedtide.stores.metrics import MetricStore
from feedtide.stores.posts import PostStore
from feedtide.streaming.metric_upserts import KeyedMetrics
from feedtide.streaming.runner import StreamConfig


def merge_new_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the legacy post store, insert missing posts from the topic, and return one row per id."""
    path = new_scratch_path(spark, "merged-posts")
    read_table(spark, data_dir, "stored_posts").write.parquet(path)
    first_new_doc_id = merge_posts(read_table(spark, data_dir, "topic_records"), path)
    has_nested_title = F.coalesce(
        F.array_contains("nested_fields", "title"), F.lit(False)
    )
    return get_first_documents(read_document_store(spark, path), "title").select(
        "id",
        (F.col("doc_id") >= first_new_doc_id).alias("inserted"),
        "docs",
        F.col("first_stored_at").alias("stored_at"),
        F.when(~has_nested_title, F.col("title")).alias("title"),
    )


def upsert_metric_documents(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Upsert the stream of unkeyed metric documents into a keyed table, so that retries overwrite earlier writes."""
    folder = folder or new_scratch_path(spark, "keyed-metrics")
    table = KeyedMetrics(spark, folder)
    table.start(
        stream_table(spark, data_dir, "stored_metrics"),
        StreamConfig(f"{folder}/checkpoint"),
    ).awaitTermination()
    return table.result()


def correct_windows_after_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store metrics for on-time sightings, upsert the late ones, and return the corrected windows."""
    folder = new_scratch_path(spark, "corrections")
    sightings = read_sightings(spark, data_dir, *METRIC_FIELDS)
    post_store = PostStore(spark, f"{folder}/posts", sightings.schema)
    metric_store = MetricStore(spark, f"{folder}/metrics")

    def read_metrics(suffix: str) -> DataFrame:
        metric_cols = (
            F.col(name).alias(f"{name}_{suffix}")
            for name in ("posts", "percentage_18plus")
        )
        return metric_store.windows().select("window_start", *metric_cols)

    on_time_sightings, late_sightings = split_late(sightings)
    upsert_observations(on_time_sightings, post_store, metric_store)
    metrics_before = read_metrics("before")
    corrected_windows = upsert_observations(late_sightings, post_store, metric_store)
    return (
        corrected_windows.join(metrics_before, "window_start", "left")
        .join(read_metrics("after"), "window_start", "left")
        .fillna(0, ["posts_before", "posts_after"])
        .select(
            "window_start",
            "posts_before",
            "posts_after",
            "percentage_18plus_before",
            "percentage_18plus_after",
        )
    )


def erase_withdrawn_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate both stores, erase authors and titles later deleted at the source, and return the affected windows."""
    folder = new_scratch_path(spark, "erasure")
    sightings = read_sightings(spark, data_dir, *METRIC_FIELDS)
    post_store = PostStore(spark, f"{folder}/posts", sightings.schema)
    metric_store = MetricStore(spark, f"{folder}/metrics")
    upsert_observations(sightings, post_store, metric_store)
    affected_windows = erase_withdrawn(sightings, post_store, metric_store).windows
    return affected_windows.join(metric_store.windows(), "window_start").select(
        "window_start",
        "posts",
        "authors_erased",
        "titles_erased",
        "most_frequent_author",
        "most_popular_word_in_title",
    )


def export_post_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    collection: str = "posts",
) -> DataFrame:
    """Export the legacy post store to a collection in the ``database`` directory and profile the exported fields."""
    target = FolderCollection(
        f"{database or new_scratch_path(spark, 'database')}/{collection}"
    )
    export_posts(read_table(spark, data_dir, "stored_posts"), target)
    return profile_fields(target.read(spark))


def compact_stored_posts(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Rewrite the string-typed post store as a typed table with one row per post."""
    typed_posts = parse_typed_documents(
        read_table(spark, data_dir, "stored_posts"), "subreddit", *METRIC_FIELDS
    )
    return write_table(typed_posts, folder or new_scratch_path(spark, "typed-posts"))


def reconcile_topic_and_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the post store with the topic, flagging missing, duplicate, store-only and mismatched posts."""
    compared_fields = ("title", "author")
    sightings = decode_records(
        read_table(spark, data_dir, "topic_records"), compared_fields
    )
    topic_posts = first_seen(sightings).select(
        "id", F.struct(*compared_fields).alias("seen")
    )
    stored_posts = get_first_documents(
        read_table(spark, data_dir, "stored_posts"), *compared_fields
    ).select("id", "docs", F.struct(*compared_fields).alias("stored"))
    topic_values = F.col("seen")
    stored_values = F.col("stored")
    status = (
        F.when(stored_values.isNull(), "missing")
        .when(topic_values.isNull(), "store_only")
        .when(F.col("docs") > 1, "stored_twice")
        .otherwise("stored_once")
    )

    def field_differs(name: str) -> Column:
        return F.when(
            topic_values.isNotNull() & stored_values.isNotNull(),
            ~topic_values[name].eqNullSafe(stored_values[name]),
        )

    return topic_posts.join(stored_posts, "id", "full").select(
        "id",
        F.coalesce("docs", F.lit(0)).alias("docs"),
        status.alias("status"),
        *(field_differs(name).alias(f"{name}_differs") for name in compared_fields),
    )


def stored_metrics_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot metric documents to one typed row per community and window, counting missing metrics and retries."""
    documents = read_table(spark, data_dir, "stored_metrics").filter(
        F.col("metric").isin(*METRICS)
    )
    return (
        get_latest_metric_documents(documents)
        .groupBy("subreddit", "window_start")
        .agg(
            *metric_pivot_aggregates(),
            (len(METRICS) - F.count("*")).cast("int").alias("metrics_missing"),
            F.sum(F.col("writes") - 1).alias("extra_docs"),
        )
    )


def stored_metrics_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored window metrics by community and day, for periods whose posts are no longer available.

    A day has at most 173 windows, which bounds the aggregation state of ``mode``.
    """
    return (
        get_latest_metric_documents(read_table(spark, data_dir, "stored_metrics"))
        .groupBy("subreddit", "window_start")
        .agg(*metric_pivot_aggregates())
        .groupBy("subreddit", utc_date("window_start").alias("day"))
        .agg(
            F.count("*").alias("windows"),
            F.avg("percentage_18plus").alias("mean_percentage_18plus"),
            F.avg("percentage_original_content").alias(
                "mean_percentage_original_content"
            ),
            F.max("minutes_since_last_post").alias("max_minutes_since_last_post"),
            F.mode("most_popular_word_in_title", deterministic=True).alias("top_word"),
        )
    )
