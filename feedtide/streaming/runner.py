"""Helpers for starting streaming queries: checkpoints, triggers, state store config and idempotent writes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedtide.stores.table import KeyedTable, writers_turn

# State grows with the number of posts, so store it on disk. Session config takes precedence over these defaults.
DEFAULT_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise every partition preallocates megabytes of disk space, even when empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class StreamConfig:
    """Streaming query settings. A query restarted with the same ``checkpoint`` resumes where it stopped.

    ``every_seconds`` sets a processing-time trigger; without it, the query processes the available data and stops.
    ``max_partitions`` caps the state and shuffle partitions. An existing checkpoint keeps its original count.
    """

    checkpoint: str
    every_seconds: int | None = None
    max_partitions: int | None = None

    def part(self, name: str) -> StreamConfig:
        """Return a copy with its own checkpoint subdirectory, for one of several queries."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")


def start(
    spark: SparkSession, writer: DataStreamWriter, config: StreamConfig
) -> StreamingQuery:
    """Start ``writer``, then restore the session config. The query keeps its own copy of any overrides."""
    trigger_options = (
        {"processingTime": f"{config.every_seconds} seconds"}
        if config.every_seconds
        else {"availableNow": True}
    )
    overrides = {
        key: value
        for key, value in DEFAULT_STATE_STORE_CONFIG.items()
        if spark.conf.get(key, None) is None
    }
    if config.max_partitions and config.max_partitions < int(
        spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    ):
        overrides[_SHUFFLE_PARTITIONS_KEY] = str(config.max_partitions)
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        return (
            writer.option("checkpointLocation", config.checkpoint)
            .trigger(**trigger_options)
            .start()
        )
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def append_stream(
    stream_df: DataFrame, path: str, config: StreamConfig
) -> StreamingQuery:
    """Append a stream to a Parquet table with exactly-once semantics."""
    return start(
        stream_df.sparkSession,
        stream_df.writeStream.format("parquet").option("path", path),
        config,
    )


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int, str], None],
    config: StreamConfig,
) -> StreamingQuery:
    """Call ``handler(batch_df, batch_id, label)`` for each micro-batch. Retries reuse the batch ID and label."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with writers_turn(batch_df.sparkSession):
            handler(batch_df, batch_id, f"{query_id}-{batch_id}")

    return start(
        stream_df.sparkSession,
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        config,
    )


def upsert_stream(
    updates: DataFrame, table: KeyedTable, config: StreamConfig
) -> StreamingQuery:
    """Upsert a streaming aggregation into ``table``, writing only the keys updated in each micro-batch."""

    def upsert_batch(batch_df: DataFrame, _: int, label: str) -> None:
        if table.has(label):
            # A retried batch must still be evaluated so that Spark commits the aggregation state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, label)

    return for_each_batch(updates, upsert_batch, config)
