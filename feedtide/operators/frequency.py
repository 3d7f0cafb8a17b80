"""Per-group value counts, modes and frequency rankings.

Values are counted before they are compared, so no task holds a group's entire frequency table in
memory. Ties are broken by the lowest value in code point order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtide.operators.skew import SALT_COLUMN, join_salted_summary, add_salt


def explode_field_values(
    df: DataFrame, keys: Sequence[str], fields: Mapping[str, Column]
) -> DataFrame:
    """Explode the given arrays into one row of ``keys``, ``field`` and ``field_value`` per non-null element."""
    structs = (
        F.struct(F.lit(name).alias("field"), values.alias("field_value"))
        for name, values in fields.items()
    )
    return (
        df.select(*keys, F.inline(F.array(*structs)))
        .withColumn("field_value", F.explode("field_value"))
        .filter(F.col("field_value").isNotNull())
    )


def count_values(
    df: DataFrame, keys: Sequence[str], fields: Mapping[str, Column]
) -> DataFrame:
    """Count the ``occurrences`` of each value per group and field in a single pass."""
    exploded_df = explode_field_values(df, keys, fields)
    return exploded_df.groupBy(*keys, "field", "field_value").agg(
        F.count("*").alias("occurrences")
    )


def most_frequent_value(value: Column, count: Column) -> Column:
    """Return an aggregate expression that selects the non-null ``value`` with the highest ``count``."""
    return F.min(
        F.when(
            value.isNotNull(), F.struct((-count).alias("rarity"), value.alias("value"))
        )
    )["value"]


def compute_modes(
    df: DataFrame, keys: Sequence[str], fields: Mapping[str, Column]
) -> DataFrame:
    """Return one row per group with the mode of each field as a column. Groups with no values are omitted."""
    # Encode field names as short codes to keep the shuffle keys small.
    codes = {name: str(index) for index, name in enumerate(fields)}
    mode_exprs = (
        most_frequent_value(
            F.when(F.col("field") == code, F.col("field_value")), F.col("occurrences")
        ).alias(name)
        for name, code in codes.items()
    )
    return (
        count_values(df, keys, {code: fields[name] for name, code in codes.items()})
        .groupBy(*keys)
        .agg(*mode_exprs)
    )


def summarize_frequencies(
    df: DataFrame, keys: Sequence[str], values: Column
) -> DataFrame:
    """Summarize the non-null elements of the ``values`` array per group, including groups that have none.

    Returns the mode (``winner``) and its ``occurrences``, the number of values ``tied`` at that count,
    the number of ``distinct`` values and the ``total`` of all occurrences.
    """
    counts = (
        df.select(*keys, F.explode_outer(values).alias("value"))
        .groupBy(*keys, "value")
        .agg(F.count("value").alias("times"))
    )
    histogram = counts.groupBy(*keys, "times").agg(
        F.min("value").alias("lowest"), F.count("value").alias("values")
    )
    return histogram.groupBy(*keys).agg(
        F.max_by("lowest", "times").alias("winner"),
        F.max("times").alias("occurrences"),
        F.max_by("values", "times").alias("tied"),
        F.sum("values").alias("distinct"),
        F.sum(F.col("values") * F.col("times")).alias("total"),
    )


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows per group by ``order_by``, numbered from 1 in ``rank_col``.

    Spark pushes the limit below the shuffle, so a large group shuffles only ``k`` rows per task.
    This only applies up to a configured threshold, so a larger ``k`` raises ``ValueError``.
    """
    config_key = "spark.sql.optimizer.windowGroupLimitThreshold"
    if k > int(df.sparkSession.conf.get(config_key)):
        raise ValueError(
            f"raise {config_key} to at least {k}, or each group is sorted in a single task"
        )
    return df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    ).filter(F.col(rank_col) <= k)


def with_count_rank(
    counts: DataFrame, keys: Sequence[str], count_col: str, rank_col: str
) -> DataFrame:
    """Rank each row within its group as 1 plus the number of rows with a greater ``count_col``.

    Ranks are computed from a histogram of the counts to avoid sorting the group. Counts that sum
    to n have at most sqrt(2n) distinct values, so the histogram is small. The join back is salted
    to avoid skew, since most rows in a group have a count of 1.
    """
    counts = add_salt(counts)
    histogram = counts.groupBy(*keys, count_col, SALT_COLUMN).agg(
        F.count("*").alias("_rows")
    )
    window_spec = (
        Window.partitionBy(*keys)
        .orderBy(F.desc(count_col))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    ranks = histogram.withColumn(
        rank_col,
        (F.coalesce(F.sum("_rows").over(window_spec), F.lit(0)) + 1).cast("int"),
    )
    return join_salted_summary(counts, ranks.drop("_rows"), [*keys, count_col])


def compute_histogram_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    quantiles: Mapping[str, float],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles per group from one row per distinct value of ``value_col``."""
    window_spec = Window.partitionBy(*keys)
    cumulative_df = histogram.withColumns(
        {
            "_up_to": F.sum(count_col).over(window_spec.orderBy(value_col)),
            "_all": F.sum(count_col).over(window_spec),
        }
    )

    def get_value_at(index: Column) -> Column:
        return F.min(F.when(F.col("_up_to") > index, F.col(value_col)))

    def quantile(q: float) -> Column:
        index = (F.col("_all") - 1) * q
        lower = get_value_at(F.floor(index))
        upper = get_value_at(F.ceil(index))
        return lower + (upper - lower) * F.max(index - F.floor(index))

    return cumulative_df.groupBy(*keys).agg(
        *(quantile(q).alias(name) for name, q in quantiles.items()), *extra_aggs
    )
