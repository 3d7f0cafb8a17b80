import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from feedtide.stores.folders import Folder
from feedtide.stores.spans import covering_spans
from feedtide.stores.table import REMOVED_COLUMN, KeyedTable, writers_turn
from tests.compare import collect_sorted_tuples
from tests.feed import at, make_df, make_sighting


@pytest.fixture
def table(spark, tmp_path):
    schema = "id string, arrival_ts timestamp, title string"
    return KeyedTable(
        spark,
        str(tmp_path / "table"),
        schema,
        ["id", "arrival_ts"],
        dated_by="arrival_ts",
    )


def make_titled_posts_df(table, removed=(), **titles_by_id):
    rows = [
        make_sighting(post_id, title=title) for post_id, title in titles_by_id.items()
    ] + [make_sighting(post_id, score=0) for post_id in removed]
    return make_df(table.spark, "post_sightings", rows).withColumn(
        REMOVED_COLUMN, F.col("score").isNotNull()
    )


def titles(df):
    return collect_sorted_tuples(df, "id", "title")


def test_new_table_is_empty(table):
    assert (titles(table.read()), table.writes(), table.unused_folders()) == ([], 0, [])


def test_last_write_wins_and_existing_readers_keep_their_snapshot(table):
    table.upsert(make_titled_posts_df(table, a="1", b="1", c="1", d="1"), "one")
    snapshot_df = table.read()
    table.upsert(make_titled_posts_df(table, a=None, c="2", removed="bc"), "two")
    table.upsert(make_titled_posts_df(table, e="3"), "three")
    assert titles(table.read()) == [("a", None), ("c", "2"), ("d", "1"), ("e", "3")]
    assert titles(snapshot_df) == [(post_id, "1") for post_id in "abcd"]


def test_upsert_with_duplicate_label_is_noop(table):
    table.upsert(make_titled_posts_df(table, a="1"), "one")
    table.upsert(make_titled_posts_df(table, a="2"), "one")
    assert (titles(table.read()), table.writes()) == ([("a", "1")], 1)


def test_failed_write_is_not_committed_and_can_be_retried(table):
    failing_df = table.spark.range(1).select(
        F.raise_error("staged failure").cast("string").alias("id")
    )
    with pytest.raises(SparkRuntimeException, match="staged failure"):
        table.upsert(
            make_titled_posts_df(table, a="lost").unionByName(
                failing_df, allowMissingColumns=True
            ),
            "one",
        )
    assert not table.has("one")
    table.upsert(make_titled_posts_df(table, b="1"), "one")
    assert titles(table.read()) == [("b", "1")]


def test_replace_writes_only_changed_rows(table):
    table.upsert(
        make_titled_posts_df(table, same=None, changed="1", gone="1", outside="1"),
        "one",
    )
    table.replace(
        table.read().filter("id <> 'outside'"),
        make_titled_posts_df(table, same=None, changed="2", new="2"),
        "two",
    )
    assert collect_sorted_tuples(table.changes("two"), "id", REMOVED_COLUMN) == [
        ("changed", False),
        ("gone", True),
        ("new", False),
    ]
    assert titles(table.read()) == [
        ("changed", "2"),
        ("new", "2"),
        ("outside", "1"),
        ("same", None),
    ]


def test_read_since_prunes_older_partitions(table):
    table.upsert(
        make_df(
            table.spark,
            "post_sightings",
            [make_sighting("old", -86_400), make_sighting("early", -1)],
        ),
        "one",
    )
    table.upsert(make_titled_posts_df(table, recent="1"), "two")
    for file in Path(table.path).glob("*/day=2024-01-22/*.parquet"):
        file.write_text("spoilt for the test")
    assert titles(table.read(since=int(at(0).timestamp()))) == [("recent", "1")]


@pytest.mark.usefixtures("like_a_cluster")
def test_rows_with_identical_timestamps_are_written_by_multiple_tasks(table):
    table.upsert(
        make_titled_posts_df(table, **{f"p{i}": "x" for i in range(1_000)}), "one"
    )
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in Path(table.path).glob("*/*/*.parquet")
    ]
    assert sum(row_counts) == 1_000 and max(row_counts) < 500


def test_compaction_preserves_rows_and_marks_replaced_folders_unused(
    table, monkeypatch
):
    def extract_commit_names(paths):
        return sorted(
            {re.search(r"commit=0*(\d+_\d+_[a-z]+)", path)[1] for path in paths}
        )

    monkeypatch.setattr("feedtide.stores.table.WRITES_PER_COMPACTION", 3)
    table.upsert(make_titled_posts_df(table, a="1", b="1", c="1"), "one")
    table.replace(table.read(), make_titled_posts_df(table, c="2"), "two")
    table.replace(table.read(), make_titled_posts_df(table, b="3", c="2"), "three")
    table.upsert(make_titled_posts_df(table, c="4"), "four")
    assert titles(table.read()) == [("b", "3"), ("c", "4")]
    assert extract_commit_names(table.read().inputFiles()) == [
        "1_1_one",
        "3_2_compacted",
        "4_4_four",
    ]
    assert extract_commit_names(table.unused_folders()) == ["2_2_two", "3_3_three"]

    table.compact()
    assert (titles(table.read()), table.writes()) == ([("b", "3"), ("c", "4")], 4)
    assert extract_commit_names(table.read().inputFiles()) == ["4_1_compacted"]
    assert extract_commit_names(table.unused_folders()) == [
        "1_1_one",
        "2_2_two",
        "3_2_compacted",
        "3_3_three",
    ]


def test_active_folder_count_grows_logarithmically_with_writes(table, monkeypatch):
    monkeypatch.setattr("feedtide.stores.table.WRITES_PER_COMPACTION", 2)
    for write_count in range(1, 17):
        table.upsert(
            make_titled_posts_df(table, a=str(write_count), **{f"p{write_count}": "x"}),
            f"write-{write_count}",
        )
        assert (
            len({Path(file).parents[1] for file in table.read().inputFiles()})
            <= 1 + write_count.bit_count()
        )
    assert titles(table.read())[0] == ("a", "16") and table.read().count() == 17


def test_table_listing_is_cached_within_writer_context(table, monkeypatch):
    listed_folders, original_names = [], Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder, pattern: listed_folders.append(folder)
        or original_names(folder, pattern),
    )
    with writers_turn(table.spark):
        for title in "12":
            table.replace(table.read(), make_titled_posts_df(table, a=title), title)
        assert (titles(table.read()), table.writes(), len(listed_folders)) == (
            [("a", "2")],
            2,
            1,
        )


def test_read_within_prunes_folders_outside_date_range(table):
    for day in range(3):
        table.upsert(
            make_df(table.spark, "post_sightings", [make_sighting("a", 86_400 * day)]),
            f"day-{day}",
        )
    start = int(at(86_400).timestamp())
    assert [
        "day-1" in file for file in table.read_within([(start, start + 1)]).inputFiles()
    ] == [True]


@pytest.mark.parametrize("wanted", [0, 3, 200])
def test_key_lookup_returns_latest_rows_regardless_of_key_count(
    spark, tmp_path, wanted
):
    table = KeyedTable(
        spark, str(tmp_path / "numbers"), "id bigint, square bigint", ["id"]
    )
    table.upsert(spark.range(500).selectExpr("id", "0L AS square"), "one")
    table.upsert(
        spark.range(500).selectExpr(
            "id", "id * id AS square", f"id = 1 AS {REMOVED_COLUMN}"
        ),
        "two",
    )
    assert collect_sorted_tuples(
        table.matching(spark.range(wanted)), "id", "square"
    ) == [(n, n * n) for n in range(wanted) if n != 1]


def test_spans_over_limit_are_merged_across_shortest_gaps(spark, monkeypatch):
    monkeypatch.setattr("feedtide.stores.spans.MAX_SPANS", 2)
    df = make_df(
        spark,
        "post_sightings",
        [make_sighting("a", seconds) for seconds in (0, 15, 45, 500)],
    )
    base_ts = at(0).timestamp()
    assert covering_spans(df, "arrival_ts", "arrival_ts", 10, 500) == [
        (base_ts, base_ts + 50),
        (base_ts + 500, base_ts + 510),
    ]
