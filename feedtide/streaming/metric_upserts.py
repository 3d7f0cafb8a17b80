"""Upsert a stream of unkeyed metric documents into a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedtide.operators.metrics import get_latest_metric_documents
from feedtide.stores.table import KeyedTable
from feedtide.streaming.runner import StreamConfig, upsert_stream


class KeyedMetrics:
    """Maintains the latest document and the write count per subreddit, window and metric."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            "subreddit string, window_start timestamp, metric string, metric_value string, "
            "doc_id bigint, written_at timestamp, writes bigint"
        )
        self.documents = KeyedTable(
            spark, f"{path}/documents", schema, ["subreddit", "window_start", "metric"]
        )
        self.tables = (self.documents,)

    def start(self, stored_metrics: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start upserting documents, deduplicating by ``doc_id`` so that redeliveries are not counted."""
        return upsert_stream(
            get_latest_metric_documents(stored_metrics.dropDuplicates(["doc_id"])),
            self.documents,
            config,
        )

    def result(self) -> DataFrame:
        """Return the current rows of the keyed table."""
        return self.documents.rows()
