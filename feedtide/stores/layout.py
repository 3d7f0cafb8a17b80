"""A consumer's stores and their directory layout."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from feedtide.operators.metrics import DEFAULT_METRIC_CONFIG, MetricConfig
from feedtide.stores.metrics import MetricStore
from feedtide.stores.offsets import OffsetStore
from feedtide.stores.posts import DocumentStore
from feedtide.stores.table import KeyedTable

_QUARANTINE_SCHEMA = "partition_id bigint, record_offset bigint, arrival_ts timestamp, record_value string, reason string"


@dataclass(frozen=True)
class Stores:
    """Output stores of the streaming consumer and the batch jobs, which can share them one writer at a time."""

    posts: DocumentStore
    metrics: MetricStore
    quarantine: KeyedTable
    offsets: OffsetStore

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        root: str,
        metric_config: MetricConfig = DEFAULT_METRIC_CONFIG,
        post_path: str | None = None,
        metric_path: str | None = None,
    ) -> Stores:
        """Open the stores in subdirectories of ``root``, with optional path overrides for posts and metrics."""
        record_keys = ["partition_id", "record_offset", "arrival_ts"]
        return cls(
            DocumentStore(spark, post_path or f"{root}/posts"),
            MetricStore(spark, metric_path or f"{root}/metrics", metric_config),
            KeyedTable(
                spark,
                f"{root}/quarantine",
                _QUARANTINE_SCHEMA,
                record_keys,
                dated_by="arrival_ts",
            ),
            OffsetStore(spark, f"{root}/offsets"),
        )

    @property
    def tables(self) -> tuple[KeyedTable, ...]:
        """All underlying tables, for maintenance."""
        return (
            self.posts,
            self.metrics,
            self.quarantine,
            self.offsets,
            self.metrics.counts,
            self.metrics.totals,
        )
