"""Tests for exactly-once metric publishing and window summary merging across stream restarts."""

from contextlib import suppress

import pytest
from pyspark.errors import StreamingQueryException

from feedtide.plans.live.queries import merge_window_summaries
from feedtide.sources.tables import stream_table
from feedtide.stores.outlets import ConsoleSink
from feedtide.streaming.final_metrics import FinalMetrics
from feedtide.streaming.runner import StreamConfig
from tests.compare import assert_matches_sql, collect_sorted_tuples
from tests.feed import at, make_edge_case_tables, make_sighting, write_tables


@pytest.fixture
def publish(spark, tmp_path):
    """Return a function that appends sightings and runs a new publisher on the same directory until it catches up."""

    def append_and_publish(*sightings, **publisher_options):
        data_dir = (
            write_tables(tmp_path, post_sightings=list(sightings))
            if sightings
            else str(tmp_path)
        )
        publisher = FinalMetrics(spark, f"{tmp_path}/final", **publisher_options)
        publisher.start(
            stream_table(spark, data_dir, "post_sightings"),
            StreamConfig(f"{tmp_path}/run"),
        ).awaitTermination()
        return publisher

    return append_and_publish


def seen(post_id, seconds, partition, author=None):
    return make_sighting(
        post_id, seconds, partition_id=partition, author=author or post_id
    )


def test_window_is_published_once_after_slowest_partition_passes_window_end(
    publish, capsys
):
    publisher = publish(
        seen("m", 10, 0),
        seen("x", 1_100, 0, "moved"),
        seen("n", 600, 1),
        console=ConsoleSink(),
    )
    assert collect_sorted_tuples(
        publisher.result(), "window_start", "most_frequent_author"
    ) == [(at(0), "m")]
    initial_documents = collect_sorted_tuples(publisher.published.read())

    # Covers a late record, a duplicate of a post in a closed window, an earlier sighting
    # of a post in an open window, and a new partition.
    late_sightings = (
        seen("z", 20, 0),
        seen("m", 700, 1, "again"),
        seen("x", 900, 1),
        seen("k", 30, 2),
    )
    publisher = publish(*late_sightings, console=ConsoleSink())
    assert collect_sorted_tuples(publisher.published.read()) == initial_documents

    publisher.finish()
    publisher.finish()
    authors = collect_sorted_tuples(
        publisher.result(), "window_start", "most_frequent_author"
    )
    assert authors == [(at(0), "m"), (at(500), "k"), (at(1_000), "z")]
    assert collect_sorted_tuples(publisher.published.read())[:7] == initial_documents
    assert capsys.readouterr().out.count('"metric":') == 21


@pytest.mark.usefixtures("crash_after_every_write")
def test_window_is_published_exactly_once_despite_crashes(publish, spark, tmp_path):
    sightings = [seen("a", 0, 0), seen("b", 500, 0)]
    publisher = None
    for _ in range(4):
        with suppress(StreamingQueryException):
            publisher = publish(*sightings)
        sightings = []
    assert collect_sorted_tuples(
        publisher.result(), "window_start", "most_frequent_author"
    ) == [(at(0), "a")]
    assert spark.read.parquet(f"{tmp_path}/final/published").count() == 7


def test_windows_stay_open_until_all_expected_partitions_have_records(publish):
    assert not publish(
        seen("a", 0, 0), seen("b", 900, 0), partitions=2
    ).published.writes()


def test_merged_out_of_order_summaries_match_batch_metrics(spark, tmp_path):
    sightings = make_edge_case_tables()["post_sightings"]
    for batch in (sightings[1::2], sightings[::2]):
        data_dir = write_tables(tmp_path, post_sightings=batch)
        result_df = merge_window_summaries(spark, data_dir, folder=f"{tmp_path}/view")
    assert_matches_sql(result_df, merge_window_summaries, data_dir)
    assert not any("/posts/" in file for file in result_df.inputFiles())
