"""Test that each live view matches its query's SQL result, regardless of how sightings are batched or ordered."""

import random
from contextlib import suppress

import pytest
from pyspark.errors import StreamingQueryException

from feedtide.operators.metrics import METRICS
from feedtide.plans.live import queries as live
from feedtide.plans.upkeep.queries import upsert_metric_documents
from feedtide.plans.windows.queries import all_window_metrics
from feedtide.sources.tables import stream_table
from feedtide.stores.metrics import MetricStore
from feedtide.stores.posts import PostChanges, PostStore
from feedtide.stores.spans import DUSK
from feedtide.streaming.archive import TopicHealth
from feedtide.streaming.metric_upserts import KeyedMetrics
from feedtide.streaming.repeats import ExpiringDedup, LatestPostState
from feedtide.streaming.runner import StreamConfig
from feedtide.streaming.views.authors import AuthorSessions, NewAuthors
from feedtide.streaming.views.communities import LatePosts, Leaderboards, SilenceAlerts
from feedtide.streaming.views.follow import maintain_post_views
from feedtide.streaming.views.links import LinkReposts
from feedtide.streaming.views.windows import ClosedWindows, SlidingMetrics
from tests.compare import assert_matches_sql, collect_sorted_tuples
from tests.feed import (
    at,
    make_edge_case_tables,
    make_df,
    sort_by_arrival,
    listing,
    make_record,
    make_sighting,
    write_tables,
)

CORRECTED_VIEWS = {
    AuthorSessions: live.stream_author_sessions,
    NewAuthors: live.stream_new_authors,
    LatePosts: live.stream_late_posts,
    Leaderboards: live.stream_running_leaders,
    SilenceAlerts: live.stream_silence_alerts,
    LinkReposts: live.stream_link_reposts,
    SlidingMetrics: live.stream_sliding_metrics,
}


def deliveries(late_share):
    """Split the edge-case sightings mid-window into two ordered batches, then any late rows sampled from day two on."""
    rng = random.Random(3)
    on_time_rows = []
    late_rows = []
    for row in sort_by_arrival(make_edge_case_tables()["post_sightings"]):
        (
            late_rows
            if row["arrival_ts"] > at(87_000) and rng.random() < late_share
            else on_time_rows
        ).append(row)
    return [
        batch for batch in (on_time_rows[:430], on_time_rows[430:], late_rows) if batch
    ]


@pytest.fixture
def refresh(spark, tmp_path):
    """Return a function that stores a batch of sightings and refreshes a view, retrying after each injected crash."""

    def retry_on_crash(func, *args):
        while True:
            with suppress(InterruptedError):
                return func(*args)

    def store_and_refresh(view, *rows):
        first_sightings = list(
            {row["id"]: row for row in reversed(sort_by_arrival(rows))}.values()
        )
        sightings_df = make_df(spark, "post_sightings", rows)
        post_store = PostStore(spark, str(tmp_path / "posts"), sightings_df.schema)
        changes = PostChanges.spanning(
            sightings_df, post_store, f"delivery-{post_store.writes()}"
        )
        retry_on_crash(
            post_store.admit,
            make_df(spark, "post_sightings", first_sightings),
            changes.label,
        )
        retry_on_crash(view.refresh, changes)

    return store_and_refresh


@pytest.fixture
def stream(spark, tmp_path):
    """Return a function that appends rows to a table and returns its stream and a config with a shared checkpoint."""

    def append_rows(table, *rows):
        data_dir = write_tables(tmp_path / "data", **{table: rows})
        return stream_table(spark, data_dir, table), StreamConfig(
            str(tmp_path / "checkpoint")
        )

    return append_rows


@pytest.mark.usefixtures("crash_after_every_write")
@pytest.mark.parametrize("kind", CORRECTED_VIEWS)
def test_view_matches_sql_after_late_data_and_crashes(
    spark, tmp_path, refresh, awkward_dir, kind
):
    view = kind(spark, str(tmp_path))
    for batch in deliveries(late_share=0.4):
        refresh(view, *batch)
    assert_matches_sql(view.result(), CORRECTED_VIEWS[kind], awkward_dir)


@pytest.mark.usefixtures("crash_after_every_write")
def test_window_metrics_match_sql_after_crashes_late_data_and_rebuild(
    spark, tmp_path, refresh, awkward_dir
):
    metric_store, (first_batch, second_batch, late_batch) = MetricStore(
        spark, str(tmp_path / "metrics")
    ), deliveries(late_share=0.4)
    for batch in (first_batch, second_batch, late_batch[::2]):
        refresh(metric_store, *batch)
    with suppress(InterruptedError):
        metric_store.rebuild(
            make_df(spark, "post_sightings", []),
            [(int(at(89_000).timestamp()), DUSK)],
            "broken-off",
        )
    refresh(metric_store, *late_batch[1::2])
    stored_df = metric_store.windows().select(
        "window_start", "window_end", "posts", *METRICS
    )
    assert_matches_sql(stored_df, all_window_metrics, awkward_dir)


def test_open_windows_persist_across_restarts(spark, tmp_path, stream, awkward_dir):
    view = ClosedWindows(spark, str(tmp_path))
    for batch in deliveries(late_share=0):
        sightings_df, config = stream("post_sightings", *batch)
        maintain_post_views(
            sightings_df, str(tmp_path / "posts"), [view], config
        ).awaitTermination()
    assert_matches_sql(view.result(), live.stream_closed_windows, awkward_dir)


def test_duplicate_sighting_closes_window_and_late_post_is_ignored(
    spark, tmp_path, refresh
):
    view = ClosedWindows(spark, str(tmp_path))
    refresh(view, make_sighting("a", 0), make_sighting("a", 1_099.999999))
    assert view.result().isEmpty()
    refresh(view, make_sighting("a", 1_100))
    refresh(view, make_sighting("late", 1))
    assert collect_sorted_tuples(view.result(), "window_start", "posts") == [(at(0), 1)]


def test_silence_alert_fires_without_a_new_post(spark, tmp_path, refresh):
    view = SilenceAlerts(spark, str(tmp_path))
    refresh(view, make_sighting("a", 0, subreddit="quiet"), make_sighting("b", 1_800))
    assert view.result().isEmpty()
    refresh(view, make_sighting("a", 9_000, subreddit="quiet"))
    assert collect_sorted_tuples(view.result()) == [("quiet", at(0), at(1_800), None)]


def test_session_splits_when_post_is_reassigned_to_another_author(
    spark, tmp_path, refresh
):
    view = AuthorSessions(spark, str(tmp_path))
    refresh(view, *(make_sighting(f"p{i}", 1_500 * i, author="ann") for i in range(6)))
    refresh(view, make_sighting("p4", 5_999, author="bo"))
    assert collect_sorted_tuples(view.result(), "author", "session_start", "posts") == [
        ("ann", at(0), 4),
        ("ann", at(7_500), 1),
        ("bo", at(5_999), 1),
    ]


def test_leaderboard_retains_counts_for_values_outside_top_n(spark, tmp_path, refresh):
    view = Leaderboards(spark, str(tmp_path), places=1)
    for batch_id, authors in enumerate((["ann", "bo", "bo"], ["ann", "ann"])):
        refresh(
            view,
            *(
                make_sighting(f"{batch_id}-{i}", subreddit="s", author=author)
                for i, author in enumerate(authors)
            ),
        )
    assert collect_sorted_tuples(view.result(), "field_value", "posts") == [("ann", 3)]


def test_every_post_is_classified_as_late_or_not_late(spark, tmp_path, refresh):
    view = LatePosts(spark, str(tmp_path))
    created_utc_by_id = {
        "first": 2_000.0,
        "edge": 1_500.0,
        "late": 1_499.5,
        "undated": 0.0,
    }
    posts = [
        make_sighting(post_id, subreddit="s", created_utc=created_utc)
        for post_id, created_utc in created_utc_by_id.items()
    ]
    refresh(view, *posts, make_sighting("bare"))
    assert collect_sorted_tuples(view.result(), "id", "seconds_behind") == [
        ("late", 500.5)
    ]
    assert collect_sorted_tuples(view.others.read(), "id") == [
        ("bare",),
        ("edge",),
        ("first",),
        ("undated",),
    ]


@pytest.mark.parametrize(
    ("kind", "table", "query"),
    [
        (ExpiringDedup, "post_sightings", live.stream_dedup_expiring),
        (LatestPostState, "post_sightings", live.stream_latest_post_state),
        (KeyedMetrics, "stored_metrics", upsert_metric_documents),
    ],
)
def test_view_matches_sql_with_shuffled_and_duplicate_rows_across_restarts(
    spark, tmp_path, stream, awkward_dir, kind, table, query
):
    rows = make_edge_case_tables()[table]
    random.Random(5).shuffle(rows)
    for batch in (rows[:200], rows[150:], rows[:200]):
        view = kind(spark, str(tmp_path))
        view.start(*stream(table, *batch)).awaitTermination()
    assert_matches_sql(view.result(), query, awkward_dir)


@pytest.mark.usefixtures("crash_after_every_write")
def test_batch_retried_after_write_still_updates_state(spark, tmp_path, stream):
    view = LatestPostState(spark, str(tmp_path))
    for score in (1, 5):
        sightings_df, config = stream(
            "post_sightings", make_sighting("a", score, score=score)
        )
        with pytest.raises(StreamingQueryException, match="staged crash"):
            view.start(sightings_df, config).awaitTermination()
        view.start(sightings_df, config).awaitTermination()
    assert collect_sorted_tuples(view.result(), "first_seen", "score_change") == [
        (at(1), 4)
    ]


def test_dedup_state_expires_one_hour_after_last_sighting(spark, tmp_path, stream):
    view = ExpiringDedup(spark, str(tmp_path))
    view.start(
        *stream(
            "post_sightings",
            make_sighting("a", 0),
            make_sighting("b", 0),
            make_sighting("a", 3_000),
        )
    ).awaitTermination()
    assert collect_sorted_tuples(view.remembered(int(at(6_600).timestamp())), "id") == [
        ("a",)
    ]
    view.start(
        *stream("post_sightings", make_sighting("a", 6_600), make_sighting("b", 6_600))
    ).awaitTermination()
    assert collect_sorted_tuples(view.result(), "id", "arrival_ts") == [
        ("a", at(0)),
        ("b", at(0)),
        ("b", at(6_600)),
    ]


def test_leaderboard_reranks_when_post_count_decreases(spark, tmp_path, refresh):
    view = Leaderboards(spark, str(tmp_path), places=1)
    refresh(
        view,
        *(
            make_sighting(f"p{i}", 9, subreddit="s", author=author)
            for i, author in enumerate(["bo", "bo", "ann"])
        ),
    )
    refresh(view, make_sighting("p0", 0, subreddit="s"))
    assert collect_sorted_tuples(view.result(), "field_value", "posts") == [("ann", 1)]


def test_topic_health_accounts_for_every_record(spark, tmp_path, stream):
    health = TopicHealth(spark, str(tmp_path / "health"), grace_seconds=100)
    payload = listing({"id": "a"})
    first_batch = [
        make_record(payload, 0),
        make_record("", 1),
        make_record(payload, 600),
    ]
    for batch in (
        first_batch,
        [make_record(payload, seconds) for seconds in (-900_000, 2, 601, 1_100)],
    ):
        health.start(*stream("topic_records", *batch)).awaitTermination()
    assert collect_sorted_tuples(
        health.result(), "window_start", "with_post", "unusable", "late", "closed"
    ) == [
        (at(-900_000), 1, 0, 1, True),
        (at(0), 2, 1, 1, True),
        (at(500), 2, 0, 0, True),
        (at(1_000), 1, 0, 0, False),
    ]
