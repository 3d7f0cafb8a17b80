"""Post deduplication that keeps the earliest record for each id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# These columns define arrival order. Rows that match on all of them are duplicates of the same record.
POSITION_COLUMNS = ("arrival_ts", "partition_id", "record_offset")


def position() -> Column:
    """Return a record's position in arrival order as a sortable struct."""
    return F.struct(*POSITION_COLUMNS)


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the first row per key by ``order_by``, with any ``extra_aggs`` computed over all of the key's rows.

    Map-side partial aggregation means that even a heavily skewed key shuffles only one row per task.
    Every column of ``df`` is shuffled, so select only the required columns first.
    """
    first_row = F.min(F.struct(*order_by, *df.drop(*keys, *order_by).columns)).alias(
        "_first"
    )
    return (
        df.groupBy(*keys)
        .agg(first_row, *extra_aggs)
        .select("*", "_first.*")
        .drop("_first")
    )


def first_seen(records: DataFrame) -> DataFrame:
    """Deduplicate ``records`` by id, keeping the earliest row. Nulls are not backfilled from later rows."""
    return get_first_per_key(records, ["id"], POSITION_COLUMNS)
