"""Archival and monitoring streams that read the topic independently of the consumer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedtide.functions.times import (
    MICROS,
    WINDOW_SECONDS,
    timestamp_literal,
    window_start,
)
from feedtide.operators.decode import (
    QUARANTINE_REASONS,
    HTTP_ERROR_REASONS,
    classify_responses,
    decode_records,
)
from feedtide.scratch import cached
from feedtide.sources.tables import SCHEMAS
from feedtide.stores.spans import covering_spans
from feedtide.stores.table import KeyedTable
from feedtide.streaming.runner import StreamConfig, append_stream, for_each_batch
from feedtide.streaming.views.follow import HighWatermark, get_first_open_window_start

GRACE_SECONDS = 600


class SightingArchive:
    """Archives every post sighting, including duplicates, to the ``post_sightings`` table used by the reports."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def start(self, records: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start archiving topic records. Missing flags stay null so that models do not train on them as false."""
        return append_stream(
            decode_records(records, null_flags=True), self.path, config
        )

    def result(self) -> DataFrame:
        """Return the archived sightings."""
        return self.spark.read.schema(SCHEMAS["post_sightings"]).parquet(self.path)


class TopicHealth:
    """Tracks delivery counts per partition and window to detect failing pollers in real time.

    Each micro-batch adds its counts to the stored windows, including the latest, so no record is missed and
    the stream is stateless. A window is ``closed`` once a record arrives ``grace_seconds`` after its
    end. Its records in subsequent micro-batches are still counted, and are also counted as ``late``.
    """

    _KEYS = ("window_start", "partition_id")
    _COUNTS = ("deliveries", "with_post", "refused", "unusable", "bytes", "late")

    def __init__(
        self, spark: SparkSession, path: str, grace_seconds: int = GRACE_SECONDS
    ) -> None:
        schema = ", ".join(
            [
                "window_start timestamp",
                *(f"{name} bigint" for name in ("partition_id", *self._COUNTS)),
            ]
        )
        self.windows = KeyedTable(
            spark, f"{path}/windows", schema, self._KEYS, dated_by="window_start"
        )
        self.clock = HighWatermark(spark, f"{path}/clock")
        self.tables = (self.windows, self.clock)
        self.grace_seconds = grace_seconds

    def start(self, records: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start aggregating a stream of topic records."""
        return for_each_batch(records, self._absorb, config)

    def result(self) -> DataFrame:
        """Return the counts and ``closed`` flag for every non-empty window."""
        return self.windows.rows().withColumn(
            "closed", self._is_closed(self.clock.time())
        )

    def _is_closed(self, watermark: int | None) -> Column:
        return F.col("window_start") < timestamp_literal(
            get_first_open_window_start(watermark, self.grace_seconds)
        )

    def _absorb(self, records: DataFrame, _: int, label: str) -> None:
        outcome = F.col("outcome")
        counts = (
            classify_responses(records)
            .groupBy(window_start("arrival_ts").alias("window_start"), "partition_id")
            .agg(
                F.count("*").alias("deliveries"),
                F.count("id").alias("with_post"),
                F.count_if(outcome.isin(*HTTP_ERROR_REASONS.values())).alias("refused"),
                F.count_if(outcome.isin(*QUARANTINE_REASONS)).alias("unusable"),
                F.coalesce(F.sum(F.octet_length("record_value")), F.lit(0)).alias(
                    "bytes"
                ),
                F.max("arrival_ts").alias("last_at"),
            )
        )
        with cached(counts):
            since, max_arrival_micros = counts.agg(
                F.unix_seconds(F.min("window_start")), F.unix_micros(F.max("last_at"))
            ).first()
            if since is None:
                return
            old_watermark, new_watermark = self.clock.advanced(max_arrival_micros)
            spans = covering_spans(
                counts,
                "window_start",
                "window_start",
                WINDOW_SECONDS,
                max_arrival_micros // MICROS - since,
            )
            existing_df = self.windows.read_within(spans)
            increments_df = counts.withColumn(
                "late",
                F.when(self._is_closed(old_watermark), F.col("deliveries")).otherwise(
                    0
                ),
            )
            grouped = existing_df.unionByName(
                increments_df, allowMissingColumns=True
            ).groupBy(*self._KEYS)
            self.windows.replace(
                existing_df,
                grouped.agg(*(F.sum(name).alias(name) for name in self._COUNTS)),
                label,
            )
        self.clock.save(new_watermark, label)
