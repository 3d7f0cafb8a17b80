"""Join helpers for skewed keys.

Spark's adaptive skew handling does not apply when the other side of a join is an aggregate on the
join key, which is the usual case here. These helpers use salting to distribute hot keys across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALT_COLUMN = "_salt"
BROADCAST_BYTES = 64 << 20
_BYTES_PER_FIELD = 24


def spread(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it has fewer partitions than cores. Use before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def add_salt(df: DataFrame) -> DataFrame:
    """Add a salt column with as many buckets as there are shuffle partitions.

    The salt is a hash of the whole row, so task retries are deterministic. Rows must be mostly distinct.
    """
    num_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn(
        SALT_COLUMN, F.pmod(F.xxhash64(*df.columns), F.lit(num_buckets))
    )


def join_salted_summary(
    salted_df: DataFrame, summary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join ``salted_df`` to its ``summary``, which has one row per key and salt, and drop the salt.

    The join is null-safe. Otherwise Spark would filter out null keys on one side only, and then
    compute ``salted_df`` twice instead of reusing its last shuffle.
    """
    aliases = {key: f"_summary_{key}" for key in (*keys, SALT_COLUMN)}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return salted_df.join(
        summary.withColumnsRenamed(aliases), join_conditions, "left"
    ).drop(SALT_COLUMN, *aliases.values())


def with_group_sums(df: DataFrame, keys: Sequence[str], **exprs: Column) -> DataFrame:
    """Add the per-group sum of each of ``exprs`` to every row."""
    df = add_salt(df)
    partial_sums = df.groupBy(*keys, SALT_COLUMN).agg(
        *(F.sum(expr).alias(name) for name, expr in exprs.items())
    )
    group_sums = partial_sums.withColumns(
        {name: F.sum(name).over(Window.partitionBy(*keys)) for name in exprs}
    )
    return join_salted_summary(df, group_sums, keys)


def fits_broadcast(df: DataFrame) -> bool:
    """Scan a DataFrame with a flat schema and return whether it is small enough to broadcast.

    Strings are sized at their column's maximum length, so the estimate is also an upper bound for any
    DataFrame with the same schema, no more rows, and values taken from the same set.
    """
    return df.agg(estimate_broadcast_bytes(df)).first()[0] <= BROADCAST_BYTES


def estimate_broadcast_bytes(df: DataFrame) -> Column:
    """Return an aggregate giving an upper bound on the in-memory size of ``df``, in bytes."""
    max_string_bytes = [
        F.coalesce(F.max(F.octet_length(name)), F.lit(0))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    return F.count("*") * sum(
        max_string_bytes, F.lit(_BYTES_PER_FIELD * len(df.columns)).cast("double")
    )


def join_lookup_table(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    small: bool | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have one row per key.

    A small lookup table is broadcast. Otherwise the join is salted, replicating each lookup row once
    per salt seen with its key, so rare keys need few copies and hot keys are distributed across tasks.
    In a loop, call ``fits_broadcast`` once and pass the result as ``small`` to skip the size check.
    """
    if fits_broadcast(lookup_df) if small is None else small:
        return df.join(F.broadcast(lookup_df), list(keys), how)
    df = add_salt(df)
    salted_lookup = df.select(*keys, SALT_COLUMN).distinct().join(lookup_df, list(keys))
    return df.join(salted_lookup, [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)
