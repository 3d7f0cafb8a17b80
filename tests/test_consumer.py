import json
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from feedtide.jobs.backfill import backfill
from feedtide.operators.metrics import METRICS
from feedtide.plans.consumer.queries import consume_topic, wall_clock_window_metrics
from feedtide.plans.topic.queries import quarantine_bad_records
from feedtide.sources.replies import polls_to_records
from feedtide.sources.tables import stream_table
from feedtide.sources.topic import FolderTopic
from feedtide.stores.layout import Stores
from feedtide.stores.outlets import ConsoleSink, DocumentDatabaseSink
from feedtide.streaming.consumer import Consumer, run_deployment
from feedtide.streaming.ingest import publish
from feedtide.streaming.runner import StreamConfig
from tests.compare import assert_matches_sql, collect_dicts, collect_sorted_tuples
from tests.feed import (
    at,
    make_edge_case_tables,
    append_parquet_file,
    make_df,
    sort_by_arrival,
    listing,
    make_record,
    write_tables,
)


@pytest.fixture
def stores(spark, tmp_path):
    return Stores.under(spark, str(tmp_path / "stores"))


@pytest.fixture
def consume(stores, tmp_path):
    """Return a function that appends records to the topic and runs the consumer until it catches up."""

    def append_and_consume(*records, checkpoint="checkpoint", **consumer_options):
        topic = FolderTopic(
            append_parquet_file(tmp_path / "topic", "topic_records", records)
        )
        Consumer(topic, stores, **consumer_options).start(
            StreamConfig(str(tmp_path / checkpoint))
        ).awaitTermination()

    return append_and_consume


def post(post_id, seconds, **fields):
    return make_record(listing({"id": post_id, **fields}), seconds)


def test_stores_are_independent_of_delivery_order(consume, stores, awkward_dir):
    records = sort_by_arrival(make_edge_case_tables()["topic_records"])
    for batch in (records[200:], records[:250:2], records[:250]):
        consume(*batch)
    metrics_df = stores.metrics.windows().select("window_start", "window_end", *METRICS)
    assert_matches_sql(metrics_df, consume_topic, awkward_dir)
    assert_matches_sql(stores.quarantine.rows(), quarantine_bad_records, awkward_dir)
    assert stores.posts.read().groupBy("id").count().agg(F.max("count")).first()[0] == 1


def test_late_first_sighting_reassigns_post_and_empties_old_window(consume, stores):
    consume(post("a", 600, author="later"), post("b", 0, author="bo"))
    consume(post("a", 10, author="ann"), post("b", 20, author="repeat"))
    assert collect_sorted_tuples(stores.posts.read(), "id", "author") == [
        ("a", "ann"),
        ("b", "bo"),
    ]
    windows = collect_sorted_tuples(
        stores.metrics.windows(),
        "window_start",
        "posts",
        "most_frequent_author",
        "metric_docs",
    )
    assert windows == [(at(0), 2, "ann", 7)]


@pytest.mark.usefixtures("crash_after_every_write")
def test_writes_exactly_once_despite_crash_after_every_write(stores, tmp_path):
    records = [post("a", 0), post("a", 1), make_record("access token is not valid", 2)]
    consumer = Consumer(
        FolderTopic(append_parquet_file(tmp_path / "topic", "topic_records", records)),
        stores,
        group="readers",
    )
    stream_config = StreamConfig(str(tmp_path / "checkpoint"))
    while not stores.offsets.writes():
        with pytest.raises(
            (InterruptedError, StreamingQueryException), match="staged crash"
        ):
            consumer.start(stream_config).awaitTermination()
    assert [table.writes() for table in stores.tables] == [1, 1, 1, 1, 0, 0]
    consumer.start(stream_config).awaitTermination()
    assert [table.read().count() for table in stores.tables] == [1, 7, 1, 1, 0, 0]


def test_consumer_group_resumes_from_committed_offsets_with_new_checkpoint(
    consume, stores, spark
):
    skipped = post("a", 0)
    first = post("b", 1)
    duplicate = post("b", 90_000)
    second = post("c", 90_001)
    offset_commit = {
        "consumer_group": "readers",
        "partition_id": 0,
        "next_offset": first["record_offset"],
    }
    stores.offsets.upsert(make_df(spark, "group_offsets", [offset_commit]), "import")
    consume(skipped, first, group="readers", with_metrics=False)
    consume(
        duplicate, second, group="readers", with_metrics=False, checkpoint="another"
    )
    assert collect_sorted_tuples(stores.posts.read(), "id", "arrival_ts") == [
        ("b", at(1)),
        ("c", at(90_001)),
    ]
    assert stores.offsets.positions("readers") == {0: second["record_offset"] + 1}


def test_consumer_deduplicates_against_backfilled_posts(consume, stores, spark):
    backfill(make_df(spark, "topic_records", [post("a", -200_000)]), stores)
    consume(post("a", 0), post("b", 1))
    assert collect_sorted_tuples(stores.metrics.windows(), "window_start", "posts") == [
        (at(-200_000), 1),
        (at(0), 1),
    ]


def test_computes_all_windows_in_backlog(consume, stores):
    consume(post("before", -200_000), post("old", 0), post("recent", 9_000))
    assert collect_sorted_tuples(stores.metrics.windows(), "window_start") == [
        (at(-200_000),),
        (at(0),),
        (at(9_000),),
    ]


def test_consumer_merges_into_recomputed_windows(consume, stores):
    consume(
        post("before", -50), post("old", 0), post("recent", 9_000), with_metrics=False
    )
    stores.metrics.remeasure(stores.posts, since=int(at(-100).timestamp()))
    consume(post("next", 9_001))
    assert collect_sorted_tuples(stores.metrics.windows(), "window_start", "posts") == [
        (at(0), 1),
        (at(9_000), 2),
    ]


def test_merges_new_posts_into_windows_without_reading_stored_posts(consume, stores):
    fields = {"title": "b a", "created_utc": 60.0, "subreddit_subscribers": 5}
    for hours in (1, 24):
        consume(
            *(post(f"p{hour}", 3_600 * hour, **fields) for hour in range(hours)),
            post(f"q{hours}", 2),
        )
    for file in Path(stores.posts.path).glob("*/*/*.parquet"):
        file.write_text("spoilt for the test")
    late_record = post(
        "late", 1, title="b", over_18=True, created_utc=300.0, subreddit_subscribers=9
    )
    consume(late_record, post("p23", 82_900), post("timely", 82_901))
    windows = collect_sorted_tuples(
        stores.metrics.windows(), "window_start", "posts", *METRICS
    )
    assert windows[0] == (at(0), 4, "b", 25.0, 0.0, None, None, 4, 4)
    assert [window[1] for window in windows] == [4, *[1] * 22, 2]


def test_wall_clock_mode_replaces_record_timestamps(consume, stores):
    start_time = datetime.now(UTC)
    consume(
        post("a", 0, over_18=True), post("b", 9_000), post("a", -9_000), wall_clock=True
    )
    (window,) = collect_dicts(stores.metrics.windows())
    assert (
        window["window_start"] <= datetime.now(UTC)
        and start_time < window["window_end"]
    )
    assert (window["posts"], window["percentage_18plus"]) == (2, 50.0)


def test_backlog_spans_multiple_wall_clock_windows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("feedtide.sources.topic._PACED_BYTES", 1)
    malformed_record = make_record("access token is not valid", 5)
    for post_ids in ("ab", "bc", "d"):
        data_dir = write_tables(
            tmp_path / "data",
            topic_records=[
                malformed_record,
                *(post(post_id, 0) for post_id in post_ids),
            ],
        )
    windows = collect_dicts(
        wall_clock_window_metrics(
            spark, data_dir, folder=str(tmp_path / "run"), window_seconds=1
        )
    )
    assert len(windows) > 1 and sum(window["posts"] for window in windows) == 4
    assert collect_sorted_tuples(
        Stores.under(spark, str(tmp_path / "run")).quarantine.read(), "arrival_ts"
    ) == [(at(5),)]


def test_short_micro_batches_cap_shuffle_partitions(spark, stores, setting, tmp_path):
    session_partitions = spark.sparkContext.defaultParallelism + 32
    setting("spark.sql.shuffle.partitions", str(session_partitions))
    topic = FolderTopic(
        append_parquet_file(
            tmp_path / "topic", "topic_records", [post("a", 0), post("b", 1)]
        )
    )
    query = Consumer(topic, stores, wall_clock=True).start(
        StreamConfig(str(tmp_path / "checkpoint"))
    )
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == max(
        session_partitions - 32, 16
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == str(session_partitions)
    assert collect_sorted_tuples(stores.metrics.windows(), "posts") == [(2,)]


def test_wall_clock_mode_deduplicates_across_partitions_without_store_lookup(
    consume, stores, monkeypatch
):
    def fail_on_lookup(*_):
        raise AssertionError("the store was searched")

    monkeypatch.setattr("feedtide.streaming.first_seen._stored_rivals", fail_on_lookup)
    consume(post("a", 0) | {"partition_id": 2}, wall_clock=True, with_metrics=False)
    duplicates = (
        post(post_id, 0) | {"partition_id": partition}
        for post_id in "ab"
        for partition in (1, 0)
    )
    consume(*duplicates, wall_clock=True, with_metrics=False)
    assert sorted(collect_sorted_tuples(stores.posts.read(), "id", "partition_id")) == [
        ("a", 2),
        ("b", 0),
    ]


def test_console_sink_prints_all_posts_and_metrics(consume, capsys):
    consume(*(post(f"p{i}", 100 * i) for i in range(30)), outlets=[ConsoleSink()])
    documents = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert (
        sum("id" in doc for doc in documents),
        sum("metric" in doc for doc in documents),
    ) == (30, 6 * 7)


def test_final_metrics_are_emitted_on_window_close_and_corrected_only_for_late_posts(
    consume, capsys
):
    def consume_and_get_final_metrics(*records):
        consume(*records, outlets=[ConsoleSink()], final_after=100)
        documents = map(json.loads, capsys.readouterr().out.splitlines())
        return {
            doc["metric"]: doc.get("metric_value")
            for doc in documents
            if doc.get("closed")
        }

    assert (
        consume_and_get_final_metrics(post("a", 0, author="bo"), post("b", 599)) == {}
    )
    assert consume_and_get_final_metrics(post("a", 600)).keys() == METRICS.keys()
    assert consume_and_get_final_metrics(post("c", 601)) == {}
    assert (
        consume_and_get_final_metrics(post("late", 1, author="ann"))[
            "most_frequent_author"
        ]
        == "ann"
    )


def test_database_sink_writes_null_metrics_for_emptied_window(consume, spark, tmp_path):
    consume(post("a", 600, author="bo"))
    options = ({"path": str(tmp_path / name)} for name in ("posts", "metrics"))
    consume(post("a", 0), outlets=[DocumentDatabaseSink("parquet", *options)])
    assert (
        collect_sorted_tuples(
            spark.read.parquet(str(tmp_path / "metrics")).filter("removed"), *METRICS
        )
        == [(None,) * 7] * 7
    )


def test_database_sink_writes_keyed_posts_and_metrics(consume, spark, tmp_path):
    posts_path = str(tmp_path / "posts")
    metrics_path = str(tmp_path / "metrics")
    records = post("a", 0, score=3, title="[1]", tags=[1, "x"]), post(
        "b", 1, title=["odd"], _id="own", media={"a": 1}
    )
    consume(
        *records,
        outlets=[
            DocumentDatabaseSink(
                "parquet", {"path": posts_path}, {"path": metrics_path}
            )
        ],
    )
    post_rows = (
        row
        for file in Path(posts_path).glob("*.parquet")
        for row in pq.read_table(file).to_pylist()
    )
    assert {
        row["_id"]: {name: value for name, value in row.items() if value}
        for row in post_rows
    } == {
        "a": {"_id": "a", "id": "a", "score": "3", "title": "[1]", "tags": ["1", "x"]},
        "b": {
            "_id": "b",
            "id": "b",
            "title": ["odd"],
            "media": '{"a":1}',
            "more_fields": [("_id", "own")],
        },
    }
    metric_rows = collect_dicts(spark.read.parquet(metrics_path))
    assert {row["_id"] for row in metric_rows} == {
        f"{at(0).timestamp():.0f}/{name}" for name in METRICS
    }
    assert all(row["timestamp"] for row in metric_rows)
    assert [
        row["percentage_18plus"] for row in metric_rows if row["percentage_18plus"]
    ] == ["0.0"]


def test_long_running_deployment_ingests_new_polls_and_exits_when_either_query_stops(
    spark, stores, tmp_path
):
    def write_poll(poll_id, post_id):
        response = {
            "poll_id": poll_id,
            "polled_at": at(poll_id),
            "body": listing({"id": post_id}),
        }
        return write_tables(tmp_path, poll_responses=[response])

    def wait_for_post(post_id):
        deadline = time.monotonic() + 180
        while (post_id,) not in collect_sorted_tuples(stores.posts.read(), "id"):
            assert time.monotonic() < deadline and not deployment.done()
            time.sleep(0.5)

    responses_df = polls_to_records(
        stream_table(spark, write_poll(0, "a"), "poll_responses")
    )
    consumer = Consumer(
        FolderTopic(str(tmp_path / "topic")), stores, with_metrics=False
    )
    with ThreadPoolExecutor(1) as pool:
        deployment = pool.submit(
            run_deployment,
            partial(publish, responses_df),
            consumer,
            StreamConfig(str(tmp_path / "runs"), 1),
        )
        try:
            wait_for_post("a")
            write_poll(1, "a")
            write_poll(2, "b")
            wait_for_post("b")
            for query in spark.streams.active:
                query.processAllAvailable()
        finally:
            for query in spark.streams.active[:1]:
                query.stop()
    assert deployment.result() is None and not spark.streams.active
    assert collect_sorted_tuples(stores.posts.read(), "id", "arrival_ts") == [
        ("a", at(0)),
        ("b", at(2)),
    ]
