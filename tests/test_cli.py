import pytest

from feedtide.cli import main
from feedtide.plans.catalog import discover_queries
from tests.compare import collect_sorted_tuples
from tests.feed import at, append_parquet_file, listing, make_record

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def feedtide(tmp_path):
    """Return a function that runs a CLI command, expanding ``@`` to the test's temporary directory."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


@pytest.fixture
def result_of(spark, feedtide, tmp_path_factory):
    """Return a function that runs a CLI command and collects the given columns of its output table."""

    def run_and_read(command, *columns):
        output_path = tmp_path_factory.mktemp("result") / "table"
        feedtide(f"{command} --out {output_path}")
        return collect_sorted_tuples(spark.read.parquet(str(output_path)), *columns)

    return run_and_read


def test_ingests_polls_into_stores_and_views(feedtide, result_of, tmp_path, capsys):
    bodies = [
        listing({"id": post_id, "title": "hello", "url": "https://x.example/"})
        for post_id in "aab"
    ]
    polls = [
        {"poll_id": poll_id, "polled_at": at(poll_id), "body": body}
        for poll_id, body in enumerate(bodies)
    ]
    append_parquet_file(tmp_path / "polls", "poll_responses", polls)
    feedtide(
        "deploy --polls @polls --topic @topic --stores @stores --checkpoint @runs --print --views link-reposts"
    )
    assert (
        '"title":"hello"' in (stdout := capsys.readouterr().out)
        and "percentage_18plus" in stdout
    )

    append_parquet_file(
        tmp_path / "polls",
        "poll_responses",
        [{"poll_id": 3, "polled_at": at(3), "body": listing({"id": "c"})}],
    )
    feedtide("ingest --polls @polls --topic @topic --checkpoint @runs/ingest")
    feedtide("consume --topic @topic --stores @stores --checkpoint @runs/consumer")
    feedtide("compact --stores @stores")
    feedtide("unused --stores @stores")
    assert f"{tmp_path}/stores/posts/commit=" in capsys.readouterr().out

    assert result_of(
        "show metrics --stores @stores", "posts", "most_popular_word_in_title"
    ) == [(3, "hello")]
    assert result_of("show link-reposts --stores @stores", "id", "previous_id") == [
        ("b", "a")
    ]


def test_archives_topic_and_queries_archive(feedtide, result_of, tmp_path):
    records = [
        make_record(listing({"id": post_id, "title": "hi"}), seconds)
        for seconds, post_id in enumerate("aab")
    ]
    append_parquet_file(tmp_path / "topic", "topic_records", records)
    feedtide(
        "archive --topic @topic --to @data/post_sightings.parquet --checkpoint @runs"
    )
    query_command = "query merge_word_counts --data-dir @data"
    assert result_of(
        f"{query_command} --set folder @counts", "word", "occurrences"
    ) == [("hi", 2)]
    assert (tmp_path / "counts" / "_SUCCESS").exists()
    with pytest.raises(SystemExit, match="no setting 'colour'"):
        feedtide(f"{query_command} --set colour red")


def test_backfill_with_custom_store_settings(feedtide, result_of, tmp_path, capsys):
    append_parquet_file(
        tmp_path / "topic",
        "topic_records",
        [make_record(listing({"id": "a"}), 70), make_record("{", 71)],
    )
    feedtide(
        "backfill --topic @topic --stores @stores --metric-store @metrics --window 60 --days 20240123 20240123"
    )
    assert result_of(
        "show metrics --stores @stores --metric-store @metrics", "window_start"
    ) == [(at(60),)]
    feedtide("show quarantine --stores @stores")
    assert "not_json" in capsys.readouterr().out


def test_follow_tracks_latest_state_of_repeated_posts(feedtide, result_of, tmp_path):
    records = [
        make_record(listing({"id": "a", "score": score}), score) for score in (1, 8)
    ]
    append_parquet_file(tmp_path / "topic", "topic_records", records)
    feedtide("follow latest-state --topic @topic --stores @stores --checkpoint @runs")
    assert result_of("show latest-state --stores @stores", "id", "score_change") == [
        ("a", 7)
    ]


def test_consumer_group_starts_at_imported_offsets_and_monitor_reads_all_records(
    feedtide, result_of, tmp_path
):
    records = [
        make_record(listing({"id": post_id}), record_offset=offset)
        for offset, post_id in enumerate("abc")
    ]
    append_parquet_file(tmp_path / "topic", "topic_records", records)
    feedtide("import-offsets --stores @stores --group readers --position 0 2")
    feedtide(
        "consume --topic @topic --stores @stores --checkpoint @runs --group readers"
    )
    assert result_of("show posts --stores @stores", "id") == [("c",)]
    feedtide("monitor --topic @topic --stores @stores --checkpoint @monitor --grace 60")
    assert result_of("show topic-health --stores @stores", "with_post", "closed") == [
        (3, False)
    ]


def test_lists_all_queries_with_descriptions(feedtide, capsys):
    feedtide("queries")
    assert [
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == sorted(discover_queries())
