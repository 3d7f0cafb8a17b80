import json
import os
import time

import pytest
from pyspark.errors import StreamingQueryException

from feedtide.functions.times import utc_date
from feedtide.sources.replies import polls_to_records, stream_landing
from feedtide.sources.tables import stream_table
from feedtide.sources.topic import FolderTopic, from_kafka_rows, open_topic
from feedtide.stores.layout import Stores
from feedtide.streaming.consumer import Consumer
from feedtide.streaming.ingest import FORBIDDEN_RESPONSE, publish, publish_landed
from feedtide.streaming.runner import StreamConfig
from tests.compare import collect_dicts, collect_sorted_tuples
from tests.feed import at, make_df, listing, make_record, write_tables


@pytest.fixture
def land(spark, tmp_path):
    """Provide a function that writes a text file to a daily landing partition, publishes new lines and returns the topic."""

    def write_and_publish(day, text, age_seconds=0):
        partition_dir = tmp_path / "landing" / f"day={day}"
        topic = FolderTopic(str(tmp_path / "topic"))
        partition_dir.mkdir(parents=True, exist_ok=True)
        file = partition_dir / f"{len(list(partition_dir.iterdir()))}.txt"
        file.write_text(text, encoding="utf-8")
        os.utime(file, (time.time() - age_seconds,) * 2)
        lines_df = stream_landing(spark, str(partition_dir.parent))
        publish_landed(
            lines_df, topic, StreamConfig(str(tmp_path / "ingest"))
        ).awaitTermination()
        return topic

    return write_and_publish


def test_publish_filters_forbidden_response_by_exact_match_and_restarts_without_duplicates(
    spark, tmp_path
):
    topic = FolderTopic(str(tmp_path / "topic"))
    bodies = [
        None,
        FORBIDDEN_RESPONSE,
        f"{FORBIDDEN_RESPONSE} ",
        "",
        "two\nlines \U0001f600",
        "same",
        "same",
    ]
    polls = [
        {"poll_id": i, "polled_at": at(i), "body": body}
        for i, body in enumerate(bodies)
    ]
    for batch in (polls[:4], polls[4:], []):
        responses_df = stream_table(
            spark, write_tables(tmp_path, poll_responses=batch), "poll_responses"
        )
        publish(
            polls_to_records(responses_df),
            topic,
            StreamConfig(str(tmp_path / "checkpoint")),
        ).awaitTermination()
    published = collect_sorted_tuples(
        topic.read(spark), "record_offset", "record_key", "record_value"
    )
    assert published == [(i, None, body) for i, body in enumerate(bodies)][2:]


def test_landing_files_are_ingested_once_regardless_of_age(spark, land):
    land("2024-02-02", f"same\n{FORBIDDEN_RESPONSE}\nsame\n")
    topic = land("2024-02-03", " é ", age_seconds=30 * 86_400)
    published = collect_sorted_tuples(
        topic.read(spark),
        utc_date("arrival_ts").cast("string").alias("day"),
        "record_value",
    )
    assert published == [
        ("2024-02-02", "same"),
        ("2024-02-02", "same"),
        ("2024-02-03", " é "),
    ]


def test_consumer_group_resumes_from_landing_offsets_and_keeps_first_occurrence(
    spark, tmp_path, land, setting
):
    setting("spark.sql.files.maxPartitionBytes", "1k")
    stores = Stores.under(spark, str(tmp_path / "stores"))
    for prefix in "ab":
        lines = (listing({"id": f"{prefix}{i % 20}", "score": i}) for i in range(100))
        topic = land("2024-02-02", "\n".join(lines))
        Consumer(topic, stores, "readers", with_metrics=False).start(
            StreamConfig(str(tmp_path / prefix))
        ).awaitTermination()
    assert set(collect_sorted_tuples(stores.posts.read(), "id", "score")) == {
        (f"{prefix}{i}", i) for prefix in "ab" for i in range(20)
    }
    assert topic.read(spark).select("arrival_ts").distinct().count() == 100


def test_retry_after_crash_does_not_duplicate_appended_lines(spark, land, monkeypatch):
    def append_and_crash(*args, original_append=FolderTopic.append):
        original_append(*args)
        raise InterruptedError("staged crash")

    monkeypatch.setattr(FolderTopic, "append", append_and_crash)
    with pytest.raises(StreamingQueryException, match="staged crash"):
        land("2024-02-02", "one\ntwo")
    monkeypatch.undo()
    published = collect_sorted_tuples(
        land("2024-02-02", "three").read(spark), "record_offset", "record_value"
    )
    assert [value for _, value in published] == ["one", "two", "three"]


def test_kafka_uri_is_parsed_into_connector_options():
    topic = open_topic(
        "kafka://one.example:9092,two.example:9092/posts?partitions=3&failOnDataLoss=false",
        1_000,
    )
    options = topic.source_options({1: 40})
    assert json.loads(options.pop("startingOffsets")) == {
        "posts": {"0": -2, "1": 40, "2": -2}
    }
    assert options == {
        "kafka.bootstrap.servers": "one.example:9092,two.example:9092",
        "subscribe": "posts",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "1000",
        "maxRecordsPerPartition": "250000",
    }
    assert topic.source_options()["startingOffsets"] == "earliest"
    assert topic.paced(8) == topic
    assert (
        "maxOffsetsPerTrigger"
        in open_topic("kafka://one.example/posts").paced(8).options
    )
    assert (
        topic.sink_options().items()
        >= {"topic": "posts", "kafka.bootstrap.servers": topic.servers}.items()
    )


def test_kafka_uri_requires_topic_name():
    with pytest.raises(ValueError, match="expected kafka://"):
        open_topic("kafka://one.example:9092")


def test_kafka_rows_are_converted_to_topic_record_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    kafka_df = spark.createDataFrame(
        [(None, "é".encode(), "posts", 0, 9, at(0))], schema
    )
    expected_df = make_df(spark, "topic_records", [make_record("é", record_offset=9)])
    assert (
        from_kafka_rows(kafka_df).dtypes,
        collect_dicts(from_kafka_rows(kafka_df)),
    ) == (expected_df.dtypes, collect_dicts(expected_df))
