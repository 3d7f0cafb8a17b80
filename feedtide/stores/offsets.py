"""Committed offsets for each consumer group and topic partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.stores.table import KeyedTable

DEFAULT_GROUP = "post-consumer"
# A source takes all of its starting offsets in a single option, so the partition count must be bounded.
MAX_PARTITIONS = 200_000

_KEYS = ["consumer_group", "partition_id"]


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the last committed ``next_offset`` per group and partition, even if it rewinds the group."""
    return commits.groupBy(*_KEYS).agg(
        F.max_by("next_offset", "commit_id").alias("next_offset")
    )


def collect_partition_offsets(offsets: DataFrame) -> dict[int, int]:
    """Collect one group's rows into a mapping of partition to next offset."""
    rows = offsets.take(MAX_PARTITIONS + 1)
    if len(rows) > MAX_PARTITIONS:
        raise ValueError(
            f"group {rows[0].consumer_group!r} has offsets for more than {MAX_PARTITIONS} partitions"
        )
    return {row.partition_id: row.next_offset for row in rows}


class OffsetStore(KeyedTable):
    """Stores the next offset to read for each consumer group and partition."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            spark,
            path,
            "consumer_group string, partition_id bigint, next_offset bigint",
            _KEYS,
        )

    def of_group(self, group: str) -> DataFrame:
        """Return the offset rows for a consumer group."""
        return self.read().filter(F.col("consumer_group") == group)

    def positions(self, group: str) -> dict[int, int]:
        """Return a group's next offset by partition, in the format that ``Topic.stream`` expects."""
        return collect_partition_offsets(self.of_group(group))

    def advance(self, group: str, records: DataFrame, label: str) -> None:
        """Advance a group past each ``last_offset`` in ``records``. Redelivered records never rewind its offsets."""
        new_offsets = records.select(
            F.lit(group).alias("consumer_group"),
            "partition_id",
            (F.col("last_offset") + 1).alias("next_offset"),
        )
        all_offsets = (
            self.of_group(group).select(*self.columns).unionByName(new_offsets)
        )
        self.upsert(
            all_offsets.groupBy(*_KEYS).agg(F.max("next_offset").alias("next_offset")),
            label,
        )
