from datetime import date

import pytest

from feedtide.jobs.backfill import backfill
from feedtide.jobs.late_records import upsert_observations, split_late
from feedtide.jobs.merge import merge_posts, read_document_store
from feedtide.operators.metrics import METRIC_FIELDS, METRICS
from feedtide.plans.windows.queries import all_window_metrics
from feedtide.sources.tables import read_sightings
from feedtide.stores.layout import Stores
from feedtide.stores.metrics import MetricStore
from feedtide.stores.posts import PostStore
from tests.compare import assert_matches_sql, collect_sorted_tuples
from tests.feed import at, append_parquet_file, make_df, listing, make_record

# The window from 100,500 to 101,000 seconds spans midnight at the end of this day.
DAY = date(2024, 1, 24)


def make_author_records_df(spark, author, **arrival_seconds):
    records = [
        make_record(listing({"id": label[0], "author": author}), seconds)
        for label, seconds in arrival_seconds.items()
    ]
    return make_df(spark, "topic_records", records)


def test_backfill_overwrites_only_requested_day(spark, tmp_path):
    stores = Stores.under(spark, str(tmp_path))
    backfill(
        make_author_records_df(
            spark, "old", a=0, gone=20_000, c=100_700, d=100_900, e=101_000
        ),
        stores,
    )
    backfill(
        make_author_records_df(
            spark, "new", a=0, a_again=30_000, c=100_700, d=100_900, e=101_000
        ),
        stores,
        (DAY, DAY),
    )
    assert collect_sorted_tuples(stores.posts.read(), "id", "author") == [
        ("a", "old"),
        ("c", "new"),
        ("d", "old"),
        ("e", "old"),
    ]
    assert collect_sorted_tuples(
        stores.metrics.windows(), "window_start", "posts", "most_frequent_author"
    ) == [
        (at(0), 1, "old"),
        (at(100_500), 2, "new"),
        (at(101_000), 1, "old"),
    ]


def test_backfill_rejects_date_range_that_would_duplicate_posts(spark, tmp_path):
    stores = Stores.under(spark, str(tmp_path))
    records_df = make_author_records_df(spark, "ann", x=20_000, x_again=110_000)
    backfill(records_df.filter(records_df.arrival_ts > at(20_000)), stores)
    with pytest.raises(ValueError, match="up to 2024-01-25"):
        backfill(records_df, stores, (DAY, DAY))
    assert stores.posts.writes() == 1
    backfill(records_df, stores, (DAY, date(2024, 1, 25)))
    assert collect_sorted_tuples(stores.metrics.windows(), "window_start", "posts") == [
        (at(20_000), 1)
    ]


def test_backfill_preserves_data_older_than_topic_retention(spark, tmp_path):
    stores = Stores.under(spark, str(tmp_path))
    records_df = make_author_records_df(
        spark, "ann", a=0, b=1_000, c=1_100, a_again=1_200
    )
    backfill(
        records_df.union(make_df(spark, "topic_records", [make_record("{", 5)])), stores
    )
    snapshots = [
        collect_sorted_tuples(table.read().drop("nested_fields"))
        for table in stores.tables
    ]
    backfill(records_df.filter(records_df.arrival_ts >= at(1_100)), stores)
    assert [
        collect_sorted_tuples(table.read().drop("nested_fields"))
        for table in stores.tables
    ] == snapshots
    assert [len(rows) for rows in snapshots] == [3, 14, 1, 0, 0, 0]


def test_upserting_late_records_matches_full_recompute(spark, tmp_path, awkward_dir):
    sightings_df = read_sightings(spark, awkward_dir, *METRIC_FIELDS)
    post_store = PostStore(spark, str(tmp_path / "posts"), sightings_df.schema)
    metric_store = MetricStore(spark, str(tmp_path / "metrics"))
    for batch_df in split_late(sightings_df):
        upsert_observations(batch_df, post_store, metric_store)
    stored_df = metric_store.windows().select(
        "window_start", "window_end", "posts", *METRICS
    )
    assert_matches_sql(stored_df, all_window_metrics, awkward_dir)


def test_merge_inserts_each_missing_post_once(spark, tmp_path):
    existing_rows = [
        {"doc_id": doc_id, "id": "a", "stored_at": at(-9), "doc": "{}"}
        for doc_id in (4, 7)
    ]
    path = append_parquet_file(tmp_path / "store", "stored_posts", existing_rows)
    for _ in range(2):
        merge_posts(make_author_records_df(spark, "ann", a=0, b=1, b_again=2), path)
    assert collect_sorted_tuples(
        read_document_store(spark, path).selectExpr(
            "id", "doc_id > 7 AS added", "stored_at", "doc"
        )
    ) == [
        ("a", False, at(-9), "{}"),
        ("a", False, at(-9), "{}"),
        ("b", True, at(1), '{"id":"b","author":"ann"}'),
    ]
