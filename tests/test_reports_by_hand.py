"""Tests that compare reports with hand-calculated results on a small synthetic dataset."""

from datetime import date

import pytest

from feedtide.plans.catalog import discover_queries
from tests.compare import collect_sorted_tuples
from tests.feed import at, listing, make_record, make_sighting, write_tables

# Midnight is 14,400 seconds after the base timestamp, inside the window starting at 14,000.
TUESDAY = date(2024, 1, 23)
WEDNESDAY = date(2024, 1, 24)
FIELDS = (
    "subreddit",
    "author",
    "domain",
    "title",
    "created_utc",
    "subreddit_subscribers",
    "score",
)
SIGHTINGS = [
    ("a", 0, "s", "ann", "x", "b a a", 1_000.0, 10, 1),
    ("a", 7_300, "s", "repeat", "w", "ignored", 9_000.0, 13, 5),
    ("b", 499, "s", "Ann", "y", " a", 1_000.0, 7, 0),
    ("c", 1_000, "s", "ann", None, None, 910.0, -1, 0),
    ("d", 14_400, "s", "", "y", "c a", 1_060.0, 9, 0),
    ("e", 14_500, None, "ann", "z", "c", 5.0, 1, 0),
    ("f", 14_600, "t", None, "z", "c c", 0.0, None, 0),
]
# Each entry is (metric, value, write time in seconds). The second entry supersedes the first.
DOCUMENTS = [
    ("most_popular_word_in_title", "lost", 500),
    ("most_popular_word_in_title", "", 999),
    ("percentage_18plus", "10.5", 500),
    ("percentage_18plus", "NaN", 1_000),
    ("minutes_since_last_post", "7", 1_000),
]
BODIES = [
    None,
    '{"message":null,"error":"403"}',
    "access token is not valid",
    listing({"id": "a"}),
]

# Maps each query to the columns to compare, followed by all expected rows in ascending order.
EXPECTED_RESULTS = {
    "activity_rollup": (
        "level subreddit day posts authors domains",
        ("all", None, None, 6, 3, 3),
        ("community", "s", None, 4, 3, 2),
        ("community", "t", None, 1, 0, 1),
        ("community_day", "s", TUESDAY, 3, 2, 2),
        ("community_day", "s", WEDNESDAY, 1, 1, 1),
        ("community_day", "t", WEDNESDAY, 1, 0, 1),
        ("day", None, TUESDAY, 3, 2, 2),
        ("day", None, WEDNESDAY, 3, 2, 2),
    ),
    "author_profiles": (
        "author posts communities active_days last_seen top_domain",
        ("", 1, 1, 1, at(14_400), "y"),
        ("Ann", 1, 1, 1, at(499), "y"),
        ("ann", 3, 1, 2, at(14_500), "x"),
    ),
    "domain_daily_share": (
        "day domain posts authors domain_rank previous_percentage",
        (TUESDAY, "x", 1, 1, 1, None),
        (TUESDAY, "y", 1, 1, 1, None),
        (WEDNESDAY, "y", 1, 1, 2, 50),
        (WEDNESDAY, "z", 2, 1, 1, 0),
    ),
    "gap_between_windows": (
        "window_start previous_window_start minutes_since_previous",
        (at(0), None, None),
        (at(1_000), at(0), -1),
        (at(14_000), at(1_000), 2),
    ),
    "posting_intervals": ("*", ("s", 3, 1, 50, 60, pytest.approx(84), 90)),
    "subscriber_hourly_series": (
        "hour_start subscribers carried hourly_change",
        (at(0), 7, False, None),
        (at(3_600), 7, True, 0),
        (at(7_200), 13, False, 6),
        (at(10_800), 13, True, 0),
        (at(14_400), 9, False, -4),
    ),
    "subscriber_net_change": (
        "*",
        ("s", at(0), 10, 7, -3, None),
        ("s", at(14_000), 9, 9, 0, 2),
    ),
    "weekly_activity_profile": ("*", ("s", 4, 0, 4, 100, 0)),
    "daily_top_words": (
        "*",
        ("s", TUESDAY, 1, "a", 3, 2),
        ("s", TUESDAY, 2, "b", 1, 1),
        ("s", WEDNESDAY, 1, "a", 1, 1),
        ("s", WEDNESDAY, 2, "c", 1, 1),
        ("t", WEDNESDAY, 1, "c", 2, 1),
    ),
    "distinctive_community_words": (
        "*",
        ("s", 1, "a", 3, 3, 3),
        ("s", 2, "b", 1, 1, 1),
        ("s", 3, "c", 1, 2, 0.5),
        ("t", 1, "c", 1, 2, 0.5),
    ),
    "merge_word_counts": (
        "*",
        (TUESDAY, "", 1, 1),
        (TUESDAY, "a", 4, 2),
        (TUESDAY, "b", 1, 1),
        (TUESDAY, "c", 1, 1),
        (WEDNESDAY, "c", 3, 1),
    ),
    "trending_title_words": ("*", (WEDNESDAY, 1, "c", 3, 0, 4)),
    "top_word_by_language": ("*", (None, None, 0, 0), ("en", "B", 2, 5)),
    "engagement_growth": (
        "subreddit day posts seen_again mean_seconds_watched mean_score_gain",
        ("s", TUESDAY, 3, 1, 7_300, 4),
        ("s", WEDNESDAY, 1, 0, None, None),
        ("t", WEDNESDAY, 1, 0, None, None),
    ),
    "repeat_poll_waste": (
        "*",
        ("s", TUESDAY, 4, 3, 25, "a", 2),
        ("s", WEDNESDAY, 1, 1, 0, "d", 1),
        ("t", WEDNESDAY, 1, 1, 0, "f", 1),
    ),
    "topic_offset_audit": ("*", (0, 4, 1, 3, 9, 2, 3, 1, 19.5)),
    "consumer_group_lag": (
        "next_offset end_offset unread_records seconds_behind",
        (5, 10, 2, 29.5),
    ),
    "stored_metrics_wide": (
        "window_start most_popular_word_in_title percentage_18plus metrics_missing extra_docs",
        (at(0), "", 10.5, 5, 1),
        (at(500), None, None, 5, 0),
    ),
    "stored_metrics_daily": ("*", ("s", TUESDAY, 2, 10.5, None, 7, "")),
    "poll_error_rates": ("*", ("s", at(0), 4, 1, 0, 1, 1, 1, 75)),
    "poll_failure_streaks": ("*", (0, "s", at(0), at(601), 3, at(602))),
    "polling_pauses": ("*", ("s", at(300), at(601), 301)),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    arrivals = [(3, 0), (4, 30), (4, 30), (6, 10.5), (9, 40)]
    return write_tables(
        tmp_path_factory.mktemp("by-hand"),
        post_sightings=[
            make_sighting(*row[:2], **dict(zip(FIELDS, row[2:], strict=True)))
            for row in SIGHTINGS
        ],
        documents=[
            {"text": " a B", "lang": "en"},
            {"text": "B\ta", "lang": "en"},
            {"text": " \n"},
        ],
        topic_records=[
            make_record("", seconds, record_offset=offset)
            for offset, seconds in arrivals
        ],
        group_offsets=[
            {
                "commit_id": commit_id,
                "consumer_group": "post-consumer",
                "partition_id": 0,
                "next_offset": offset,
            }
            for commit_id, offset in enumerate([9, 5])
        ],
        stored_metrics=[
            {
                "doc_id": doc_id,
                "subreddit": "s",
                "metric": metric,
                "metric_value": value,
                "written_at": at(seconds),
            }
            for doc_id, (metric, value, seconds) in enumerate(DOCUMENTS)
        ],
        poll_responses=[
            {
                "poll_id": seconds,
                "subreddit": "s",
                "polled_at": at(seconds),
                "body": body,
            }
            for seconds, body in zip([0, 300, 601, 602], BODIES, strict=True)
        ],
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_report_matches_expected_rows(spark, data_dir, name):
    columns, *expected_rows = EXPECTED_RESULTS[name]
    assert (
        collect_sorted_tuples(
            discover_queries()[name](spark, data_dir), *columns.split()
        )
        == expected_rows
    )


def test_spike_baseline_includes_empty_windows(spark, tmp_path):
    posts = [
        make_sighting(f"p{i}", seconds)
        for i, seconds in enumerate([0] * 86 + [86_000, 86_500])
    ]
    spikes_df = discover_queries()["post_volume_spikes"](
        spark, write_tables(tmp_path, post_sightings=posts)
    )
    assert collect_sorted_tuples(spikes_df) == [
        (at(86_000), 1, 0.5, pytest.approx(42.75**0.5), False),
        (at(86_500), 1, pytest.approx(1 / 172), pytest.approx(171**0.5 / 172), True),
    ]
