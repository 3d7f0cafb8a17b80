"""Read raw poll responses and convert them to topic records."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtide.functions.times import DAY, midnight, shift, utc_date
from feedtide.scratch import cached, materialize
from feedtide.sources.tables import build_file_stream_reader

# A landing directory contains text files with one response per line, partitioned as day=YYYY-MM-DD.
LANDING_SCHEMA = "value string, day date"
# Size of the offset range reserved for each micro-batch: enough for a petabyte of responses.
OFFSETS_PER_BATCH = 1 << 40


def polls_to_records(polls: DataFrame) -> DataFrame:
    """Convert ``poll_responses`` rows to records in a single topic partition, using the poll id as the offset."""
    return polls.select(
        F.col("polled_at").alias("arrival_ts"),
        F.lit(0).cast("bigint").alias("partition_id"),
        F.col("poll_id").alias("record_offset"),
        F.col("body").alias("record_value"),
    )


def read_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read every line in a landing directory, with its ``day``."""
    return spark.read.schema(LANDING_SCHEMA).text(landing_dir)


def stream_landing(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from a landing directory, each tagged with its source file ``split``."""
    split = F.struct(
        *(
            f"_metadata.file_{name}"
            for name in ("modification_time", "path", "block_start")
        )
    )
    return (
        build_file_stream_reader(spark, LANDING_SCHEMA, files_per_batch)
        .text(landing_dir)
        .select("value", "day", split.alias("split"))
    )


@contextmanager
def landed_records(lines: DataFrame, batch_id: int) -> Iterator[DataFrame]:
    """Yield a ``stream_landing`` micro-batch as records in a single topic partition. Deterministic across retries.

    Lines have no offset or timestamp, so both are derived. Offsets increase by micro-batch, file modification
    time, file path and line order. The arrival time is the file's modification time; if that falls outside
    the file's ``day`` partition, its lines are spaced evenly across the partition's day, in order.
    """
    with cached(
        lines.withColumn("serial", F.monotonically_increasing_id())
    ) as indexed_lines:
        # One row per file split. This is small, since the stream has already listed each of the batch's files.
        splits = indexed_lines.groupBy("split").agg(
            F.min("serial").alias("first_serial"), F.count("*").alias("lines")
        )
        batch_window = Window.partitionBy(F.lit(batch_id))
        file_window = Window.partitionBy("split.file_path")
        splits = splits.select(
            "split",
            (
                F.sum("lines").over(batch_window.orderBy("split"))
                - F.col("lines")
                - F.col("first_serial")
            ).alias("in_batch"),
            (
                F.sum("lines").over(file_window.orderBy("split"))
                - F.col("lines")
                - F.col("first_serial")
            ).alias("in_file"),
            F.sum("lines").over(file_window).alias("file_lines"),
        )
        modified_ts = F.col("split.file_modification_time")
        row_id = F.col("serial")
        estimated_ts = shift(
            midnight("day"),
            F.floor(DAY * (F.col("in_file") + row_id) / F.col("file_lines")),
        )
        yield indexed_lines.join(materialize(splits, "landing"), "split").select(
            F.when(utc_date(modified_ts) != F.col("day"), estimated_ts)
            .otherwise(modified_ts)
            .alias("arrival_ts"),
            F.lit(0).cast("bigint").alias("partition_id"),
            (batch_id * OFFSETS_PER_BATCH + F.col("in_batch") + row_id).alias(
                "record_offset"
            ),
            F.col("value").alias("record_value"),
        )
