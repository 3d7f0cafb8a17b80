"""Tests that the skew-handling operators match the equivalent plain window functions and joins."""

import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedtide.operators.frequency import (
    compute_histogram_quantiles,
    top_k,
    with_count_rank,
)
from feedtide.operators.ordered import (
    BLOCK_COLUMN,
    assign_balanced_blocks,
    assign_offset_blocks,
    runs,
    with_preceding_max,
    with_previous_row,
)
from feedtide.operators.skew import (
    SALT_COLUMN,
    fits_broadcast,
    join_lookup_table,
    add_salt,
    with_group_sums,
)
from tests.compare import assert_tables_equal, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("like_a_cluster")

KEY, ORDER = ["key"], ["record_offset"]
BLOCK_PARTITIONERS = {
    "balanced": lambda df: assign_balanced_blocks(df, KEY, ORDER),
    "uncut": lambda df: assign_balanced_blocks(df, KEY, ORDER, like=df.limit(0)),
    "by offset": lambda df: assign_offset_blocks(df, size=5),
}


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame: a hot key with half the rows, a key with a constant value, and many small groups."""
    rng = random.Random(1)
    keys = [
        rng.choice(["hot", "hot", "calm", f"k{rng.randrange(60)}"]) for _ in range(600)
    ]
    values = [
        1 if key == "calm" else rng.choice([None, 1, 1, 1, rng.randrange(500)])
        for key in keys
    ]
    records = zip(keys, range(-20, 580), values, strict=True)
    return spark.createDataFrame(
        spark.createDataFrame(
            records, "key string, record_offset long, value long"
        ).toArrow()
    )


@pytest.mark.parametrize("cutter", BLOCK_PARTITIONERS)
def test_preceding_max_and_lag_match_window_functions_across_blocks(rows, cutter):
    blocks_df = BLOCK_PARTITIONERS[cutter](rows)
    window_spec = Window.partitionBy(*KEY).orderBy(*ORDER)
    expected_df = rows.withColumn(
        "found",
        F.max("value").over(window_spec.rowsBetween(Window.unboundedPreceding, -1)),
    )
    assert_tables_equal(
        with_preceding_max(blocks_df, KEY, ORDER, found=F.col("value")).toArrow(),
        expected_df.toArrow(),
    )
    lagged_df = with_previous_row(blocks_df, KEY, ORDER, "value").select(
        *rows.columns, F.col("previous.value").alias("found")
    )
    assert_tables_equal(
        lagged_df.toArrow(),
        rows.withColumn("found", F.lag("value").over(window_spec)).toArrow(),
    )


@pytest.mark.parametrize("cutter", BLOCK_PARTITIONERS)
def test_runs_are_merged_across_blocks(rows, cutter):
    expected = []
    for key, key_rows in groupby(collect_sorted_tuples(rows), lambda row: row[0]):
        key_runs = [
            (value, [row[1] for row in run])
            for value, run in groupby(key_rows, lambda row: row[2])
        ]
        for run_number, (value, offsets) in enumerate(key_runs, 1):
            next_run_offset = (
                key_runs[run_number][1][0] if run_number < len(key_runs) else None
            )
            expected.append(
                (
                    key,
                    run_number,
                    value,
                    len(offsets),
                    offsets[0],
                    offsets[-1],
                    next_run_offset,
                )
            )
    boundary_cols = (
        F.col(boundary)["record_offset"].alias(boundary)
        for boundary in ("first", "last", "following")
    )
    runs_df = runs(BLOCK_PARTITIONERS[cutter](rows), KEY, ORDER, ["value"])
    assert (
        collect_sorted_tuples(runs_df, "key", "run", "value", "length", *boundary_cols)
        == expected
    )


def test_hot_key_is_split_even_with_identical_timestamps(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    skewed_df = spark.range(30_000).withColumns(
        {"key": key, "time": F.timestamp_micros(F.lit(1_234_567))}
    )
    block_sizes_df = (
        assign_balanced_blocks(skewed_df, KEY, ["time", "id"])
        .groupBy("key", BLOCK_COLUMN)
        .count()
    )
    assert block_sizes_df.agg(F.max("count")).first()[0] < 3_000
    assert (
        add_salt(skewed_df)
        .groupBy("key", SALT_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 3_000
    )


def test_count_ranks_match_window_ranks(rows):
    counts_df = rows.dropna()
    expected_df = counts_df.withColumn(
        "place", F.rank().over(Window.partitionBy(*KEY).orderBy(F.desc("value")))
    )
    assert_tables_equal(
        with_count_rank(counts_df, KEY, "value", "place").toArrow(),
        expected_df.toArrow(),
    )


def test_group_sums_match_window_sums_including_null_keys(rows):
    expected_df = rows.withColumn(
        "total", F.sum("record_offset").over(Window.partitionBy("value"))
    )
    assert_tables_equal(
        with_group_sums(rows, ["value"], total=F.col("record_offset")).toArrow(),
        expected_df.toArrow(),
    )


@pytest.mark.parametrize("small", [True, False])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_matches_plain_join(rows, how, small):
    lookup_df = rows.filter(F.col("key") != "calm").groupBy(*KEY).count()
    assert_tables_equal(
        join_lookup_table(rows, lookup_df, KEY, how, small).toArrow(),
        rows.join(lookup_df, KEY, how).toArrow(),
    )


def test_broadcast_threshold_uses_bytes_not_row_count(spark, monkeypatch):
    monkeypatch.setattr("feedtide.operators.skew.BROADCAST_BYTES", 10_000)
    assert fits_broadcast(spark.range(100))
    assert not fits_broadcast(spark.range(2).withColumn("text", F.lit("x" * 6_000)))


def test_histogram_quantiles_interpolate_like_numpy(rows):
    histogram_df = rows.dropna().groupBy("key", "value").count()
    actual = dict(
        collect_sorted_tuples(
            compute_histogram_quantiles(
                histogram_df, KEY, "value", "count", {"p90": 0.9}
            )
        )
    )
    groups = groupby(
        collect_sorted_tuples(rows.dropna(), "key", "value"), lambda row: row[0]
    )
    assert actual == pytest.approx(
        {key: np.quantile([value for _, value in group], 0.9) for key, group in groups}
    )


def test_top_k_rejects_k_above_window_group_limit_threshold(rows):
    with pytest.raises(ValueError, match="windowGroupLimitThreshold"):
        top_k(rows, KEY, ORDER, 1_000_000, "place")
