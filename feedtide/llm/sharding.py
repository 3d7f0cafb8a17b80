"""Split a corpus into contiguous shards of nearly equal size using global prefix sums.

Rows are range-partitioned by sort key. Running sums are computed within each range in parallel, then
offset by the totals of the preceding ranges to make them global. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedtide.operators.ordered import BLOCK_COLUMN, assign_balanced_blocks
from feedtide.scratch import materialize

SHARDS = 16
MAX_SHARDS = 1 << 20


def with_sizes(docs: DataFrame) -> DataFrame:
    """Add ``size`` (UTF-8 byte length plus one for a separator) and ``text_crc32``. Null text is treated as empty."""
    encoded = F.coalesce("text", F.lit("")).cast("binary")
    return docs.withColumns(
        {"size": F.length(encoded).cast("bigint") + 1, "text_crc32": F.crc32(encoded)}
    )


def assign_shards(
    df: DataFrame,
    num_shards: int = SHARDS,
    order_by: Sequence[str] = ("doc_id", "text_crc32"),
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot`` (position within the shard) to each row. ``size`` must be positive.

    Rows are ordered by the numeric ``order_by`` columns, nulls first. Each row is assigned to the shard containing
    its midpoint, so shard boundaries are within half a row of their targets; a row larger than a shard may leave
    a shard empty. Tied and duplicate rows get distinct slots and are distributed across tasks, however many there are.
    """
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"shards must be between 1 and {MAX_SHARDS}")
    sort_keys = {f"key_{i}": name for i, name in enumerate(order_by)}
    indexed_df = df.drop("shard", "slot").select(
        F.struct("*").alias("row"),
        "size",
        *(F.col(name).alias(key) for key, name in sort_keys.items()),
        F.monotonically_increasing_id().alias("serial"),
    )
    # Materialize so that the generated row ids are stable across task retries.
    indexed_df = materialize(indexed_df, "shards").withColumn("corpus", F.lit(0))
    sort_columns = [*sort_keys, "serial"]
    ranges_df = assign_balanced_blocks(indexed_df, ["corpus"], sort_columns).fillna(
        0, [BLOCK_COLUMN]
    )

    running_window = (
        Window.partitionBy(BLOCK_COLUMN)
        .orderBy(*sort_columns)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    doubled_midpoint = (
        2 * (F.col("bytes_before") + F.col("bytes_so_far")) - F.col("size")
    ).cast("decimal(30)")
    sharded_df = (
        ranges_df.withColumns(
            {
                "bytes_so_far": F.sum("size").over(running_window),
                "rows_so_far": F.count("*").over(running_window),
            }
        )
        .join(F.broadcast(_compute_range_offsets(ranges_df)), BLOCK_COLUMN)
        .select(
            "row",
            F.call_function("div", doubled_midpoint * num_shards, 2 * F.col("total"))
            .cast("int")
            .alias("shard"),
            (F.col("rows_before") + F.col("rows_so_far")).alias("rank"),
        )
    )
    shard_starts_df = sharded_df.groupBy("shard").agg(F.min("rank").alias("first"))
    slot = F.col("rank") - F.col("first")
    return sharded_df.join(F.broadcast(shard_starts_df), "shard").select(
        "row.*", "shard", slot.alias("slot")
    )


def write_shards(docs: DataFrame, path: str, num_shards: int = SHARDS) -> None:
    """Write ``docs`` as Parquet to new ``<path>/shard=<n>`` directories, with each file sorted by ``slot``."""
    sharded_df = assign_shards(with_sizes(docs), num_shards).repartitionByRange(
        "shard", "slot"
    )
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _compute_range_offsets(ranges_df: DataFrame) -> DataFrame:
    """Compute each range's starting byte and row offsets, and the total corpus size in bytes.

    ``assign_balanced_blocks`` bounds the number of ranges.
    """
    totals_df = ranges_df.groupBy("corpus", BLOCK_COLUMN).agg(
        F.sum("size").alias("bytes"), F.count("*").alias("rows")
    )
    corpus_window = Window.partitionBy("corpus")
    running_window = corpus_window.orderBy(BLOCK_COLUMN)
    offsets_df = totals_df.select(
        BLOCK_COLUMN,
        *(
            (F.sum(name).over(running_window) - F.col(name)).alias(f"{name}_before")
            for name in ("bytes", "rows")
        ),
        F.sum("bytes").over(corpus_window).alias("total"),
    )
    return materialize(offsets_df, "shards")
