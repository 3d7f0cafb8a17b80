"""Queries over ``topic_records``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtide.functions.json_values import variant_to_text
from feedtide.functions.numbers import percentage
from feedtide.functions.times import seconds_between, utc_date
from feedtide.operators.decode import (
    decode_records,
    get_first_post_records,
    get_listing_children,
    parse_responses,
    get_http_error_reason,
    get_rejected_records,
)
from feedtide.operators.dedup import POSITION_COLUMNS, get_first_per_key
from feedtide.operators.documents import explode_fields
from feedtide.operators.metrics import METRIC_FIELDS
from feedtide.operators.ordered import assign_offset_blocks, with_preceding_max
from feedtide.operators.skew import join_lookup_table, with_group_sums
from feedtide.scratch import checkpoint, new_scratch_path, write_table
from feedtide.sources.tables import read_table, stream_table
from feedtide.stores.offsets import DEFAULT_GROUP, get_latest_commits
from feedtide.streaming.archive import SightingArchive, TopicHealth
from feedtide.streaming.runner import StreamConfig


def decode_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every record that contains a post into typed columns, skipping invalid responses."""
    return decode_records(_read_topic_records(spark, data_dir), METRIC_FIELDS).select(
        "partition_id", "record_offset", "arrival_ts", "id", *METRIC_FIELDS
    )


def archive_topic_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a new archive with the ``post_sightings`` schema, so that every report can read it."""
    folder = new_scratch_path(spark, "archive")
    archive = SightingArchive(spark, f"{folder}/post_sightings.parquet")
    archive.start(
        stream_table(spark, data_dir, "topic_records"),
        StreamConfig(f"{folder}/checkpoint"),
    ).awaitTermination()
    return archive.result()


def quarantine_bad_records(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Quarantine records other than posts and forbidden or rate-limited responses, once each with a reason."""
    return write_table(
        get_rejected_records(_read_topic_records(spark, data_dir)),
        folder or new_scratch_path(spark, "quarantine"),
    )


def flatten_post_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each post to one row per non-null field, so that fields outside the schema can be queried too."""
    value, json_type = F.col("value"), F.col("kind")
    element_count = F.when(
        json_type == "array", F.size(value.try_cast("array<variant>"))
    )
    element_count = element_count.when(
        json_type == "object", F.size(value.try_cast("map<string,variant>"))
    )
    return (
        explode_fields(get_first_post_records(_read_topic_records(spark, data_dir)))
        .filter(~F.is_variant_null("value"))
        .select(
            "id",
            "field",
            "kind",
            F.when(json_type.isin("string", "boolean"), value.try_cast("string")).alias(
                "text_value"
            ),
            F.when(json_type == "number", value.try_cast("double")).alias(
                "number_value"
            ),
            element_count.alias("elements"),
        )
    )


def post_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types of each day's posts to detect schema drift."""
    counts = checkpoint(
        explode_fields(get_first_post_records(_read_topic_records(spark, data_dir)))
        .groupBy(utc_date("arrival_ts").alias("day"), "field", "kind")
        .agg(F.count("*").alias("posts"))
    )
    field_window = Window.partitionBy("field", "kind")
    # Every post has exactly one id, so that field's counts sum to the daily post count.
    return with_group_sums(
        counts, ["day"], day_posts=F.when(F.col("field") == "id", F.col("posts"))
    ).select(
        "day",
        "field",
        "kind",
        "posts",
        percentage(F.col("posts"), F.col("day_posts")).alias("percentage"),
        (F.col("day") == F.min("day").over(field_window)).alias("is_new"),
        (F.col("day") == F.max("day").over(field_window)).alias("is_last"),
    )


def explode_listing_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode listings into distinct posts. The consumer reads only the first entry; posts never first are ``missed``."""
    post = F.col("child.data")
    order_cols = [*POSITION_COLUMNS, "first_position"]
    listing_entries = (
        parse_responses(
            _read_topic_records(spark, data_dir), "struct<id variant, title variant>"
        )
        .filter(get_http_error_reason().isNull())
        .select(
            *POSITION_COLUMNS,
            F.posexplode(get_listing_children()).alias("first_position", "child"),
        )
        .select(
            variant_to_text(post["id"]).alias("id"),
            *order_cols,
            variant_to_text(post["title"]).alias("title"),
        )
        .dropna(subset="id")
        .distinct()
    )
    aggregates = F.count("*").alias("appearances"), (F.min("first_position") > 0).alias(
        "missed"
    )
    return get_first_per_key(listing_entries, ["id"], order_cols, *aggregates).select(
        "id", "appearances", "missed", "arrival_ts", "first_position", "title"
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redeliveries, offset gaps and out-of-order records per partition to check if a replay is reliable."""
    records = (
        _read_topic_records(spark, data_dir)
        .groupBy(*POSITION_COLUMNS)
        .agg(F.count("*").alias("deliveries"))
    )
    records_with_max = with_preceding_max(
        assign_offset_blocks(records),
        ["partition_id"],
        ["record_offset"],
        previous_offset=F.col("record_offset"),
        reached=F.col("arrival_ts"),
    )
    missing_offsets = F.coalesce(
        F.col("record_offset") - F.col("previous_offset") - 1, F.lit(0)
    )
    seconds_behind = F.greatest(seconds_between("arrival_ts", "reached"), F.lit(0.0))
    return records_with_max.groupBy("partition_id").agg(
        F.count("*").alias("records"),
        F.sum(F.col("deliveries") - 1).alias("redelivered"),
        F.min("record_offset").alias("first_offset"),
        F.max("record_offset").alias("last_offset"),
        F.count_if(missing_offsets > 0).alias("gaps"),
        F.sum(missing_offsets).alias("missing_offsets"),
        F.count_if(seconds_behind > 0).alias("out_of_order"),
        F.max(seconds_behind).alias("max_seconds_behind"),
    )


def stream_topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts, denied requests and invalid records per partition and window, including open windows."""
    folder = new_scratch_path(spark, "health")
    health = TopicHealth(spark, folder)
    health.start(
        stream_table(spark, data_dir, "topic_records"),
        StreamConfig(f"{folder}/checkpoint"),
    ).awaitTermination()
    return health.result()


def consumer_group_lag(
    spark: SparkSession, data_dir: str, *, group: str = DEFAULT_GROUP
) -> DataFrame:
    """Compute consumer group lag per partition, in seconds and in records (not offsets, which have gaps)."""
    commits = get_latest_commits(
        read_table(spark, data_dir, "group_offsets").filter(
            F.col("consumer_group") == group
        )
    )
    is_unread = F.coalesce(F.col("record_offset") >= F.col("next_offset"), F.lit(True))
    next_arrival = F.min_by("arrival_ts", F.when(is_unread, F.col("record_offset")))
    return (
        join_lookup_table(
            _read_topic_records(spark, data_dir).select(*POSITION_COLUMNS).distinct(),
            commits,
            ["partition_id"],
            "left",
        )
        .groupBy("partition_id", "next_offset")
        .agg(
            (F.max("record_offset") + 1).alias("end_offset"),
            F.count_if(is_unread).alias("unread_records"),
            F.coalesce(
                seconds_between(next_arrival, F.max("arrival_ts")), F.lit(0.0)
            ).alias("seconds_behind"),
        )
    )


def _read_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_records")
