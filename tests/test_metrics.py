import random

import pytest

from feedtide.operators.dedup import first_seen
from feedtide.operators.metrics import (
    METRICS,
    PRECISE_METRIC_CONFIG,
    DEFAULT_METRIC_CONFIG,
    MetricConfig,
    build_metric_documents,
    compute_window_metrics,
)
from tests.compare import assert_tables_equal, collect_dicts, collect_sorted_tuples
from tests.feed import at, make_edge_case_tables, make_df, make_sighting

# This timestamp is exactly representable as a float32; the adjacent float32 values are 128 seconds away.
CREATED_UTC = 1_700_000_000.0


def compute_metric_per_window(
    spark, metric, field, windows, config=DEFAULT_METRIC_CONFIG
):
    """Compute ``metric`` for consecutive windows, each given as its posts' ``field`` values in arrival order."""
    posts = [
        make_sighting(
            f"{window_index}-{post_index}",
            500 * window_index + post_index,
            **{field: value},
        )
        for window_index, values in enumerate(windows)
        for post_index, value in enumerate(values)
    ]
    metrics_df = compute_window_metrics(
        make_df(spark, "post_sightings", posts[::-1]), rules=config
    )
    return dict(
        zip(
            windows,
            (
                value
                for _, value in collect_sorted_tuples(
                    metrics_df, "window_start", metric
                )
            ),
            strict=True,
        )
    )


def test_most_popular_word(spark):
    expected = {
        ("b b", "a"): "b",
        ("b a", "B"): "B",
        ("\U0001f600 \uffee",): "￮",
        (" a", "", "b"): "",
        (None, "  "): None,
    }
    assert (
        compute_metric_per_window(
            spark, "most_popular_word_in_title", "title", expected
        )
        == expected
    )


@pytest.mark.parametrize("field", ["author", "domain"])
def test_most_frequent_value_ignores_nulls(spark, field):
    expected = {
        (None, None, "x"): "x",
        ("b", "a", "b"): "b",
        ("b", ""): "",
        (None,): None,
    }
    assert (
        compute_metric_per_window(spark, f"most_frequent_{field}", field, expected)
        == expected
    )


def test_percentage_denominator_includes_null_flags(spark):
    expected = {(True, None, False): 1 / 3 * 100, (None,): 0.0, (True,): 100.0}
    assert (
        compute_metric_per_window(spark, "percentage_18plus", "over_18", expected)
        == expected
    )


@pytest.mark.parametrize(
    ("rules", "minutes"),
    [(DEFAULT_METRIC_CONFIG, (0, 2)), (PRECISE_METRIC_CONFIG, (1, 1))],
)
def test_minutes_between_two_latest_posts(spark, rules, minutes):
    expected = {
        (CREATED_UTC, CREATED_UTC + 63): minutes[0],
        (CREATED_UTC + 65, 5.0, CREATED_UTC): minutes[1],
        (CREATED_UTC, 5.0, CREATED_UTC): 0,
        (CREATED_UTC, 0.0, -60.0, None): 0,
        (None,): 0,
    }
    assert (
        compute_metric_per_window(
            spark, "minutes_since_last_post", "created_utc", expected, rules
        )
        == expected
    )


@pytest.mark.parametrize(
    ("rules", "after_first_gap"),
    [(DEFAULT_METRIC_CONFIG, 0), (PRECISE_METRIC_CONFIG, 4)],
)
def test_subscriber_count_range(spark, rules, after_first_gap):
    expected = {
        (9, None, 5): 4,
        (None, 5, 9): after_first_gap,
        (None, -1, 9): 10,
        (9, 0): 0,
        (-1, -5): 0,
        (None,): 0,
    }
    actual = compute_metric_per_window(
        spark, "subscribers_since_last_stream", "subreddit_subscribers", expected, rules
    )
    assert actual == expected


def test_window_produces_seven_documents_including_null_metrics(spark):
    posts_df = make_df(
        spark, "post_sightings", [make_sighting("a", 70, author="ann", over_18=True)]
    )
    documents = collect_dicts(
        build_metric_documents(
            compute_window_metrics(posts_df, rules=MetricConfig(window_seconds=60))
        )
    )
    assert {(row["window_start"], row["window_end"]) for row in documents} == {
        (at(60), at(120))
    }
    assert {row["metric"]: row["metric_value"] for row in documents} == dict(
        zip(METRICS, [None, "100.0", "0.0", "ann", None, "0", "0"], strict=True)
    )


def test_deduplication_keeps_first_sighting_including_nulls(spark):
    sightings = [
        make_sighting("a", 5, title="later", partition_id=0, record_offset=1),
        make_sighting("a", 0, title="other partition", partition_id=2, record_offset=1),
        make_sighting("a", 0, title="higher offset", partition_id=1, record_offset=9),
        make_sighting("a", 0, title=None, partition_id=1, record_offset=8),
        make_sighting("A", 9, title="another post"),
    ]
    posts_df = first_seen(make_df(spark, "post_sightings", sightings))
    assert collect_sorted_tuples(posts_df, "id", "title") == [
        ("A", "another post"),
        ("a", None),
    ]


def test_metrics_are_unaffected_by_duplicate_and_reordered_sightings(spark):
    sightings = make_edge_case_tables()["post_sightings"]
    shuffled_duplicates = random.Random(0).sample(sightings * 3, 3 * len(sightings))
    actual_df, expected_df = (
        compute_window_metrics(first_seen(make_df(spark, "post_sightings", rows)))
        for rows in (shuffled_duplicates, sightings)
    )
    assert_tables_equal(actual_df.toArrow(), expected_df.toArrow())
