"""Deduplicate a stream of possibly out-of-order records into the post store.

Spark's ``dropDuplicates`` keeps whichever row it reads first, and shuffles all duplicates of an id
to one task. A post, however, is the record with the earliest *arrival time*, which may be appended to
the topic up to a day late. The state is therefore a streaming aggregate of each id's earliest position,
latest arrival and sighting count, only a few bytes per post. Record payloads bypass the state.
Each task pre-aggregates them to one per id before the shuffle that combines them with the state rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedtide.functions.times import MICROS, WINDOW_SECONDS
from feedtide.operators.dedup import POSITION_COLUMNS, position
from feedtide.operators.skew import join_lookup_table
from feedtide.scratch import cached
from feedtide.stores.posts import PostChanges, PostStore
from feedtide.stores.spans import covering_spans
from feedtide.streaming.runner import StreamConfig, for_each_batch

IS_FIRST_COLUMN = "is_first"


def store_first_seen(
    records: DataFrame,
    posts: PostStore,
    config: StreamConfig,
    on_change: Callable[[PostChanges, DataFrame], None],
    keep_null_id: Column | bool = False,
    uses_batch_time: bool = False,
) -> StreamingQuery:
    """Upsert the earliest record for each ``id`` into ``posts``. Late records are never dropped.

    Records with a null id are not posts. Those matching ``keep_null_id`` are keyed by position and marked as first.
    With ``uses_batch_time``, all records carry their micro-batch's timestamp, so an id with only one timestamp is new.

    After each write, ``on_change`` receives the changes and the reduced micro-batch: the first record and
    ``last_offset`` per id and partition. Only rows flagged by ``IS_FIRST_COLUMN`` retain their payload.
    """
    keyed_df = records.select(
        "id",
        F.when(F.col("id").isNull() & keep_null_id, position()).alias("place"),
        *POSITION_COLUMNS,
        F.struct(*records.drop("id", *POSITION_COLUMNS).columns).alias("content"),
    )
    state_df = (
        keyed_df.dropna(how="all", subset=["id", "place"])
        .groupBy("id", "place")
        .agg(
            F.min(position()).alias("earliest"),
            F.max("arrival_ts").alias("latest_ts"),
            F.count("*").alias("ever"),
        )
        .withColumn("partition_id", F.col("earliest.partition_id"))
    )

    def write_batch(batch_df: DataFrame, batch_id: int, label: str) -> None:
        is_candidate = F.col(IS_FIRST_COLUMN) & F.col("id").isNotNull()
        with cached(_reduce_batch(batch_df, uses_batch_time)) as reduced_df:
            since, max_arrival_micros, conflict_count = reduced_df.agg(
                F.unix_seconds(F.min(F.when(is_candidate, F.col("arrival_ts")))),
                F.unix_micros(F.max("last_ts")),
                F.count_if(is_candidate & F.col("seen_elsewhere")),
            ).first()
            candidates = reduced_df.filter(is_candidate)
            if max_arrival_micros is None:
                posts.upsert(posts.read_within([]), label)
                return
            changes = PostChanges(
                posts,
                label,
                max_arrival_micros // MICROS if since is None else since,
                max_arrival_micros,
            )
            # The state covers every stored id only if this stream has been the only writer.
            existing_df = None
            if posts.writes() == batch_id:
                existing_df = (
                    _stored_rivals(candidates, changes)
                    if conflict_count and batch_id
                    else posts.read_within([])
                )
            posts.admit(candidates, label, changes.since, existing_df)
            on_change(changes, reduced_df)

    return for_each_batch(
        keyed_df.unionByName(state_df, allowMissingColumns=True), write_batch, config
    )


def _reduce_batch(batch_df: DataFrame, uses_batch_time: bool) -> DataFrame:
    """Return the first record per id and partition, merged with the id's state row if the partition matches."""
    record = F.when(
        F.col("ever").isNull(), F.struct(position().alias("position"), "content")
    )
    seen_elsewhere = F.max("ever") > F.count("record_offset")
    if uses_batch_time:
        seen_elsewhere &= F.max("latest_ts") > F.max("earliest.arrival_ts")
    return (
        batch_df.groupBy("id", "place", "partition_id")
        .agg(
            F.min(record).alias("first"),
            F.max("record_offset").alias("last_offset"),
            F.max("arrival_ts").alias("last_ts"),
            seen_elsewhere.alias("seen_elsewhere"),
            *(F.max(name).alias(name) for name in ("earliest", "latest_ts")),
        )
        .filter(F.col("first").isNotNull())
        .withColumn(
            IS_FIRST_COLUMN, F.col("first.position").eqNullSafe(F.col("earliest"))
        )
        .withColumn("content", F.when(F.col(IS_FIRST_COLUMN), F.col("first.content")))
        .drop("place", "partition_id", "earliest")
        .select("*", "first.position.*", "content.*")
        .drop("first", "content")
    )


def _stored_rivals(candidates: DataFrame, changes: PostChanges) -> DataFrame:
    """Return the stored posts for previously seen candidates. Each falls between its id's first and last sighting."""
    conflicts_df = candidates.filter("seen_elsewhere")
    spans = covering_spans(
        conflicts_df, "arrival_ts", "latest_ts", WINDOW_SECONDS, changes.extent
    )
    return join_lookup_table(
        changes.posts.read_within(spans), conflicts_df.select("id"), ["id"], "left_semi"
    )
