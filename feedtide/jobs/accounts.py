"""Reconciliation reports that compare job inputs with the contents of the topic and the stores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.functions.times import utc_date, window_start
from feedtide.operators.decode import classify_responses
from feedtide.stores.layout import Stores


def reconcile_landing(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Compare daily counts of landing ``lines`` with published topic records, with or without a post."""
    published_counts = (
        classify_responses(records)
        .groupBy(utc_date("arrival_ts").alias("day"))
        .agg(
            F.count("*").alias("published"),
            F.count("id").alias("post_lines"),
            F.count_distinct("id").alias("distinct_posts"),
        )
    )
    return (
        lines.groupBy("day")
        .agg(F.count("*").alias("lines"))
        .join(published_counts, "day", "left")
        .fillna(0)
    )


def reconcile_polls(polls: DataFrame, records: DataFrame, stores: Stores) -> DataFrame:
    """Count published ``polls`` per window, broken down into rejected, duplicate and stored records."""
    published_counts = _aggregate_by_window(
        classify_responses(records),
        stores,
        published=F.count("*"),
        rejected=F.count_if(F.col("outcome") != "post"),
    )
    count_columns = ["published", "rejected", "repeats", "posts", "metric_docs"]
    return (
        _aggregate_by_window(polls, stores, polls=F.count("*"))
        .join(published_counts, "window_start", "left")
        .join(reconcile_stores(stores), "window_start", "left")
        .withColumn(
            "repeats",
            F.col("published") - F.col("rejected") - F.coalesce("posts", F.lit(0)),
        )
        .fillna(0, count_columns)
        .select("window_start", "polls", *count_columns, "percentage_18plus")
    )


def reconcile_restart(posts_at_stop: DataFrame, stores: Stores) -> DataFrame:
    """Summarize the stores per window, including the number of posts already stored before the stop."""
    return (
        reconcile_stores(stores)
        .join(
            _aggregate_by_window(
                posts_at_stop, stores, stored_before_stop=F.count("*")
            ),
            "window_start",
            "left",
        )
        .fillna(0, "stored_before_stop")
        .select(
            "window_start",
            "posts",
            "stored_before_stop",
            "percentage_18plus",
            "metric_docs",
        )
    )


def reconcile_stores(stores: Stores) -> DataFrame:
    """Full outer join stored post counts with stored metrics by window to expose gaps on either side."""
    post_counts = _aggregate_by_window(stores.posts.read(), stores, posts=F.count("*"))
    metrics = stores.metrics.windows().drop("posts")
    return post_counts.join(metrics, "window_start", "full").fillna(
        0, ["posts", "metric_docs"]
    )


def _aggregate_by_window(
    df: DataFrame, stores: Stores, **aggregations: Column
) -> DataFrame:
    window = window_start("arrival_ts", stores.metrics.rules.window_seconds).alias(
        "window_start"
    )
    return df.groupBy(window).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
