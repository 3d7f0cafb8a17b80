"""Ordered scans over groups that may be too large for a single task.

A window partitioned by key sorts all of a key's rows in one task. These operators instead split large
groups into blocks of consecutive rows. Blocks are scanned in parallel, and a one-row summary per
block propagates state from the preceding blocks.

Assign blocks with ``assign_balanced_blocks`` or ``assign_offset_blocks``, then pass the result to a
scan. Keys must not be null, and ``order_by`` must be unique within a key.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

# Block ID, increasing in sort order within a key; null for keys that are not split.
BLOCK_COLUMN = "_block"
SPLIT_POINTS_PER_TASK = 16
MAX_SPLIT_POINTS = 20_000
OFFSETS_PER_BLOCK = 1 << 14
_MIN_SPLIT_POINTS = 4
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def assign_balanced_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Split large groups into blocks of similar size, even when many rows share a timestamp.

    Split points are sampled from ``df``, or from ``like``, a similar table that is cheaper to read.
    They affect only load balancing, never results. They are embedded in the query plan, so task
    retries are deterministic. ``order_by`` must not include string columns, which keeps them small.
    """
    like = df if like is None else like
    sample_size = min(
        SPLIT_POINTS_PER_TASK
        * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        MAX_SPLIT_POINTS,
    )
    key_hash = F.xxhash64(*keys)
    sort_key = F.struct(key_hash.alias("key"), *order_by)
    sample_df = like.select(sort_key.alias("cut")).sample(
        sample_size / max(like.count(), sample_size), seed=0
    )
    samples = (
        sample_df.select("cut.key", F.to_json("cut", _TIMESTAMP_FORMAT_OPTIONS))
        .orderBy("key")
        .limit(2 * sample_size)
        .collect()
    )
    hot_keys = {
        key
        for key, count in Counter(key for key, _ in samples).items()
        if count >= _MIN_SPLIT_POINTS
    }
    if not hot_keys:
        return df.withColumn(BLOCK_COLUMN, F.lit(None).cast("int"))
    points_json = ",".join(point for key, point in samples if key in hot_keys)
    split_points = F.sort_array(
        F.from_json(
            F.lit(f"[{points_json}]"),
            ArrayType(sample_df.schema[0].dataType),
            _TIMESTAMP_FORMAT_OPTIONS,
        )
    )
    return df.withColumn(
        BLOCK_COLUMN,
        F.when(
            key_hash.isin(hot_keys), _bisect_right(split_points, len(samples), sort_key)
        ),
    )


def _bisect_right(sorted_array: Column, max_length: int, value: Column) -> Column:
    """Count the elements of ``sorted_array`` that are at most ``value``, using binary search."""

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    return F.aggregate(
        F.lit([1 << bit for bit in reversed(range(max_length.bit_length()))]),
        F.lit(0),
        advance,
    )


def assign_offset_blocks(
    records: DataFrame, size: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Split each topic partition by offset into blocks of at most ``size`` records."""
    return records.withColumn(
        BLOCK_COLUMN, F.col("record_offset") - F.pmod("record_offset", F.lit(size))
    )


def with_preceding_max(
    blocks: DataFrame, keys: Sequence[str], order_by: Sequence[str], **values: Column
) -> DataFrame:
    """Add the running maximum of each of ``values`` over the preceding rows; null for a key's first row."""
    block_keys = [*keys, BLOCK_COLUMN]
    preceding_rows = (
        Window.partitionBy(*block_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy(BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_columns = {name: f"_carried_{name}" for name in values}
    prefix_maxima = (
        blocks.filter(F.col(BLOCK_COLUMN).isNotNull())
        .groupBy(*block_keys)
        .agg(*(F.max(value).alias(name) for name, value in values.items()))
        .select(
            *block_keys,
            *(
                F.max(name).over(preceding_blocks).alias(prefix_columns[name])
                for name in values
            ),
        )
        .dropna(how="all", subset=list(prefix_columns.values()))
    )
    return (
        blocks.withColumns(
            {name: F.max(value).over(preceding_rows) for name, value in values.items()}
        )
        .join(prefix_maxima, block_keys, "left")
        .withColumns({name: F.greatest(name, prefix_columns[name]) for name in values})
        .drop(BLOCK_COLUMN, *prefix_columns.values())
    )


def with_previous_row(
    blocks: DataFrame, keys: Sequence[str], order_by: Sequence[str], *columns: str
) -> DataFrame:
    """Add ``previous``, a struct of the previous row's ``order_by`` and ``columns``; null for a key's first row."""
    return with_preceding_max(
        blocks, keys, order_by, previous=F.struct(*order_by, *columns)
    )


def runs(
    blocks: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with equal ``values``, using null-safe equality.

    The output has the keys and values, ``run`` (numbered from 1 per key) and ``length``. The structs ``first``,
    ``last`` and ``following`` hold the ``order_by`` columns of the run's first row, last row and the next row.
    """
    block_keys = [*keys, BLOCK_COLUMN]
    run_value = F.struct(*values)
    sort_key = F.struct(*order_by)
    within_block = Window.partitionBy(*block_keys).orderBy(*order_by)
    partial_runs = (
        blocks.withColumns(
            {
                "_opens": ~run_value.eqNullSafe(F.lag(run_value).over(within_block)),
                "following": F.lead(sort_key).over(within_block),
            }
        )
        .withColumn(
            "_piece",
            F.count_if("_opens").over(
                within_block.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .withColumns({"first": sort_key, "last": sort_key, "length": F.lit(1)})
        .groupBy(*block_keys, "_piece", *values)
        .agg(*_run_merge_aggregates())
    )

    across_blocks = Window.partitionBy(*keys).orderBy(BLOCK_COLUMN)
    continues_run = F.col("_head").eqNullSafe(F.lag("_tail").over(across_blocks))
    block_boundaries = (
        partial_runs.filter(F.col(BLOCK_COLUMN).isNotNull())
        .groupBy(*block_keys)
        .agg(
            F.count("*").alias("_pieces"),
            F.min_by(run_value, "_piece").alias("_head"),
            F.max_by(run_value, "_piece").alias("_tail"),
            F.min("first").alias("_start"),
        )
        .withColumn("_opened", F.col("_pieces") - continues_run.cast("int"))
        .select(
            *block_keys,
            (F.sum("_opened").over(across_blocks) - F.col("_pieces")).alias(
                "_runs_before"
            ),
            F.lead("_start").over(across_blocks).alias("_next_block"),
        )
        .filter((F.col("_runs_before") > 0) | F.col("_next_block").isNotNull())
    )
    return (
        partial_runs.join(block_boundaries, block_keys, "left")
        .withColumn("run", F.col("_piece") + F.coalesce("_runs_before", F.lit(0)))
        .withColumn("following", F.coalesce("following", "_next_block"))
        .groupBy(*keys, "run", *values)
        .agg(*_run_merge_aggregates())
    )


def _run_merge_aggregates() -> list[Column]:
    """Return aggregates that merge adjacent segments of a run."""
    return [
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.max_by("following", "last").alias("following"),
        F.sum("length").alias("length"),
    ]
