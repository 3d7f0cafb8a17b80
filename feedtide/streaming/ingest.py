"""The ingest job: publishes the pollers' raw responses to the post topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedtide.sources.replies import OFFSETS_PER_BATCH, landed_records
from feedtide.sources.topic import Topic
from feedtide.streaming.runner import StreamConfig, for_each_batch, start

# The only error response filtered out at ingest. Other errors reach the topic, and the consumer drops them.
FORBIDDEN_RESPONSE = '{"message":"Forbidden","error":403}'


def publish(records: DataFrame, topic: Topic, run: StreamConfig) -> StreamingQuery:
    """Publish responses unchanged, filtering out nulls and ``FORBIDDEN_RESPONSE``.

    ``records`` is a stream from ``polls_to_records``. The query is stateless and does not shuffle.
    """
    return start(
        records.sparkSession, topic.writer(records.filter(_should_publish())), run
    )


def publish_landed(lines: DataFrame, topic: Topic, run: StreamConfig) -> StreamingQuery:
    """Assign topic positions to the lines from ``stream_landing``, then publish them as ``publish`` does."""
    is_first_batch = True

    def append_batch(batch_df: DataFrame, batch_id: int, _: str) -> None:
        nonlocal is_first_batch
        # Only the first micro-batch of a run can be a retry.
        with landed_records(batch_df, batch_id) as records:
            topic.append(
                records.filter(_should_publish()),
                batch_id * OFFSETS_PER_BATCH if is_first_batch else None,
            )
        is_first_batch = False

    return for_each_batch(lines, append_batch, run)


def _should_publish() -> Column:
    return F.col("record_value") != FORBIDDEN_RESPONSE
