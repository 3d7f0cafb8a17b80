"""The post topic, backed by either Kafka or a directory of Parquet files.

Both backends read rows of ``RECORD_SCHEMA`` and write rows with the position columns and a ``record_value``.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field, replace
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from feedtide.sources.tables import SCHEMAS, build_file_stream_reader
from feedtide.stores.folders import Folder

RECORD_SCHEMA = SCHEMAS["topic_records"]
KAFKA_SCHEME = "kafka://"
_KAFKA_EARLIEST = -2
# Large Kafka partitions are split across tasks to keep each task within this limit.
_KAFKA_RECORDS_PER_TASK = 250_000
# Per-core micro-batch size for a rate-limited topic: a few seconds of work.
_PACED_BYTES, _PACED_RECORDS = 4 << 20, 32_000

# Starting offset by partition. Partitions without an entry are read from the earliest offset.
Offsets = Mapping[int, int]


class Topic(Protocol):
    """Interface for reading from and writing to a topic."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained records as a batch DataFrame."""

    def stream(
        self, spark: SparkSession, start_offsets: Offsets | None = None
    ) -> DataFrame:
        """Stream records beginning at ``start_offsets``."""

    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends records without keys."""

    def append(self, records: DataFrame, retry_offset: int | None = None) -> None:
        """Append a batch of records. Those at or after ``retry_offset`` may have been written already."""

    def paced(self, num_cores: int) -> Topic:
        """Return this topic rate-limited to small micro-batches, unless a batch size is already set."""


@dataclass(frozen=True)
class FolderTopic:
    """A directory-backed topic. Publishing is exactly-once for a single publisher with a single checkpoint."""

    path: str
    name: str = "posts"
    files_per_batch: int | None = None
    bytes_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(RECORD_SCHEMA).parquet(self.path)

    def stream(
        self, spark: SparkSession, start_offsets: Offsets | None = None
    ) -> DataFrame:
        records = build_file_stream_reader(
            spark, RECORD_SCHEMA, self.files_per_batch, self.bytes_per_batch
        ).parquet(self.path)
        return (
            records.filter(is_at_or_after_offsets(start_offsets))
            if start_offsets
            else records
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        return (
            self._rows(records).writeStream.format("parquet").option("path", self.path)
        )

    def append(self, records: DataFrame, retry_offset: int | None = None) -> None:
        folder = Folder(records.sparkSession, self.path)
        if folder.holds("_spark_metadata"):
            raise ValueError(
                f"{self.path} has another publisher, whose log would hide these records"
            )
        if retry_offset is not None and folder.holds(""):
            existing = self.read(records.sparkSession).filter(
                F.col("record_offset") >= retry_offset
            )
            records = records.join(
                existing, ["partition_id", "record_offset"], "left_anti"
            )
        self._rows(records).write.mode("append").parquet(self.path)

    def paced(self, num_cores: int) -> Topic:
        has_limit = self.files_per_batch or self.bytes_per_batch
        return (
            self
            if has_limit
            else replace(self, bytes_per_batch=num_cores * _PACED_BYTES)
        )

    def _rows(self, records: DataFrame) -> DataFrame:
        return records.select(
            "record_offset",
            "partition_id",
            F.lit(self.name).alias("topic"),
            "arrival_ts",
            F.lit(None).cast("binary").alias("record_key"),
            "record_value",
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka-backed topic. Requires the ``spark-sql-kafka-0-10`` package.

    The broker assigns record positions and timestamps, and publishing is at-least-once.
    ``options`` are passed through to the connector. The connector requires a starting offset for
    every partition, so the partition count is fetched from the broker unless ``partitions`` is set.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    partitions: int = 0

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_rows(
            spark.read.format("kafka").options(**self.source_options()).load()
        )

    def stream(
        self, spark: SparkSession, start_offsets: Offsets | None = None
    ) -> DataFrame:
        topic = (
            self.discovered(spark) if start_offsets and not self.partitions else self
        )
        return from_kafka_rows(
            spark.readStream.format("kafka")
            .options(**topic.source_options(start_offsets))
            .load()
        )

    def discovered(self, spark: SparkSession) -> KafkaTopic:
        """Return a copy with the partition count, fetched using the admin client bundled with the connector."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self.sink_options().items():
            if name.startswith("kafka."):
                properties.setProperty(name.removeprefix("kafka."), value)
        with closing(
            spark._jvm.org.apache.kafka.clients.admin.AdminClient.create(properties)
        ) as admin:
            description = (
                admin.describeTopics([self.name]).allTopicNames().get().get(self.name)
            )
            return replace(self, partitions=description.partitions().size())

    def writer(self, records: DataFrame) -> DataStreamWriter:
        return (
            _values(records).writeStream.format("kafka").options(**self.sink_options())
        )

    def append(self, records: DataFrame, retry_offset: int | None = None) -> None:
        _values(records).write.format("kafka").options(**self.sink_options()).save()

    def paced(self, num_cores: int) -> Topic:
        return replace(
            self,
            options={
                "maxOffsetsPerTrigger": str(num_cores * _PACED_RECORDS),
                **self.options,
            },
        )

    def sink_options(self) -> dict[str, str]:
        """Return the connector options for publishing."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def source_options(self, start_offsets: Offsets | None = None) -> dict[str, str]:
        """Return the connector options for reading from ``start_offsets``."""
        offsets = {
            **dict.fromkeys(range(self.partitions), _KAFKA_EARLIEST),
            **(start_offsets or {}),
        }
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": (
                json.dumps({self.name: offsets}) if start_offsets else "earliest"
            ),
            "maxRecordsPerPartition": str(_KAFKA_RECORDS_PER_TASK),
            **self.options,
        }


def open_topic(location: str, batch_size: int | None = None) -> Topic:
    """Open the topic at ``kafka://<servers>/<name>[?partitions=<n>&<option>=<value>]`` or at a directory path.

    ``batch_size`` limits each micro-batch, in records for Kafka and in files for a directory.
    """
    if not location.startswith(KAFKA_SCHEME):
        return FolderTopic(location, files_per_batch=batch_size)
    url = urlsplit(location)
    name = url.path.strip("/")
    options = dict(parse_qsl(url.query))
    if not url.netloc or not name:
        raise ValueError(f"expected {KAFKA_SCHEME}<servers>/<name>")
    if batch_size:
        options["maxOffsetsPerTrigger"] = str(batch_size)
    num_partitions = int(options.pop("partitions", 0))
    return KafkaTopic(url.netloc, name, options, num_partitions)


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Convert Kafka connector rows to topic records, decoding the value as UTF-8."""
    return df.select(
        F.col("offset").alias("record_offset"),
        F.col("partition").cast("bigint").alias("partition_id"),
        "topic",
        F.col("timestamp").alias("arrival_ts"),
        F.col("key").alias("record_key"),
        F.col("value").cast("string").alias("record_value"),
    )


def _values(records: DataFrame) -> DataFrame:
    return records.select(F.col("record_value").alias("value"))


def get_partition_offset(offsets: Offsets) -> Column:
    """Look up a row's ``partition_id`` in ``offsets``, returning null if it is missing."""
    offset_map = F.from_json(
        F.lit(json.dumps(dict(offsets))), "map<string,bigint>"
    ).cast("map<bigint,bigint>")
    return F.try_element_at(offset_map, "partition_id")


def is_at_or_after_offsets(start_offsets: Offsets) -> Column:
    """Check whether a record is at or after its partition's starting offset. True if the partition has none."""
    return F.coalesce(
        F.col("record_offset") >= get_partition_offset(start_offsets), F.lit(True)
    )
