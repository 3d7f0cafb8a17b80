"""Tests that sketch estimates stay within their error bounds, using exact counts computed without Spark."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from feedtide.operators.bloom import IdBloomFilter
from feedtide.plans.sketches import queries
from feedtide.plans.topic.queries import decode_posts
from tests.compare import collect_sorted_tuples
from tests.feed import read_first_sightings, read_rows, make_sighting, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a high-cardinality dataset with more authors and words than any sketch can track exactly."""
    posts = [
        make_sighting(
            f"p{i}",
            subreddit=f"s{i // 80_000}",
            author=f"a{i % 120_000}",
            title=f"once{i} level{(i & -i).bit_length()}",
            created_utc=1.0 + i**2 % 9_973,
        )
        for i in range(160_000)
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), post_sightings=posts)


@pytest.fixture(params=["sample_dir", "awkward_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_attributed_posts(data_dir):
    return [
        post
        for post in read_first_sightings(data_dir)
        if None not in (post["subreddit"], post["author"])
    ]


def test_approx_distinct_authors_within_error_bound(spark, data_dir):
    authors_by_group = defaultdict(list)
    for post in read_attributed_posts(data_dir):
        community = post["subreddit"]
        day = post["arrival_ts"].date()
        for group in (
            ("community_day", community, day),
            ("community", community, None),
            ("all", None, None),
        ):
            authors_by_group[group].append(post["author"])
    results = collect_sorted_tuples(queries.approx_distinct_authors(spark, data_dir))
    assert {row[:3]: row[3] for row in results} == {
        group: len(authors) for group, authors in authors_by_group.items()
    }
    for *group, _, estimate in results:
        assert estimate == pytest.approx(
            len(set(authors_by_group[tuple(group)])), rel=0.05, abs=2
        )


def test_approx_frequent_words_within_error_bound(spark, data_dir):
    counts_by_day = defaultdict(Counter)
    for post in read_first_sightings(data_dir):
        counts_by_day[post["arrival_ts"].date()].update(
            re.findall(r"[^ \t-\r]+", post["title"] or "")
        )
    totals = {day: counts.total() for day, counts in counts_by_day.items()}
    results = collect_sorted_tuples(queries.approx_frequent_words(spark, data_dir))
    heavy_hitters = {
        (day, word)
        for day in counts_by_day
        for word, count in counts_by_day[day].items()
        if count >= 0.005 * totals[day]
    }
    assert heavy_hitters and heavy_hitters <= {row[:2] for row in results}
    for day, word, estimate, total in results:
        assert total == totals[day]
        assert counts_by_day[day][word] >= 0.004 * total
        assert abs(estimate - counts_by_day[day][word]) <= 0.001 * total


def test_approx_capture_lag_within_error_bound(spark, data_dir):
    lags_by_day = defaultdict(list)
    for post in read_first_sightings(data_dir):
        if (post["created_utc"] or 0) > 0:
            lags_by_day[post["arrival_ts"].date()].append(
                post["arrival_ts"].timestamp() - post["created_utc"]
            )
    results = collect_sorted_tuples(queries.approx_capture_lag(spark, data_dir))
    assert {day: post_count for day, post_count, *_ in results} == {
        day: len(lags) for day, lags in lags_by_day.items()
    }
    for day, post_count, *estimates in results:
        lags = sorted(lags_by_day[day])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * post_count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * post_count) + 1, post_count)
            assert lags[min_rank - 1] - 1e-3 <= estimate <= lags[max_rank - 1] + 1e-3


def test_approx_audience_overlap_within_error_bound(spark, data_dir):
    audiences = defaultdict(Counter)
    for post in read_attributed_posts(data_dir):
        if post["author"] != "[deleted]":
            audiences[post["subreddit"]][post["author"]] += 1
    top_communities = sorted(
        audiences, key=lambda name: (-audiences[name].total(), name)
    )[:50]
    results = collect_sorted_tuples(queries.approx_audience_overlap(spark, data_dir))
    assert [row[:2] for row in results] == list(
        combinations(sorted(top_communities), 2)
    )
    for a, b, union_estimate, intersection_estimate in results:
        union_size = len(audiences[a] | audiences[b])
        intersection_size = len(audiences[a] & audiences[b])
        assert (union_estimate, intersection_estimate) == pytest.approx(
            (union_size, intersection_size), abs=1 + 0.03 * union_size
        )
        assert 0 <= intersection_estimate <= union_estimate


def test_stored_id_check_has_no_false_negatives(spark, sample_dir, awkward_dir):
    for data_dir in (sample_dir, awkward_dir):
        stored_ids = {row["id"] for row in read_rows(data_dir, "stored_posts")}
        results = collect_sorted_tuples(queries.approx_stored_id_check(spark, data_dir))
        first_arrivals_df = (
            decode_posts(spark, data_dir)
            .groupBy("id")
            .agg(F.min("arrival_ts").alias("arrival_ts"))
        )
        assert [row[:2] for row in results] == collect_sorted_tuples(first_arrivals_df)
        assert {
            maybe_stored
            for post_id, _, maybe_stored in results
            if post_id in stored_ids
        } == {True}
        false_positive_flags = [
            maybe_stored
            for post_id, _, maybe_stored in results
            if post_id not in stored_ids
        ]
        assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 5


def test_reloaded_bloom_filter_preserves_error_rate(spark, tmp_path):
    ids_df = spark.range(200_000).select(
        F.col("id").cast("string"), (F.col("id") < 100_000).alias("stored")
    )
    IdBloomFilter.build(ids_df.filter("stored")).save(str(tmp_path / "filter"))
    probed_df = IdBloomFilter.load(spark, str(tmp_path / "filter")).probe(
        ids_df, "maybe"
    )
    positive_counts = dict(
        collect_sorted_tuples(probed_df.filter("maybe").groupBy("stored").count())
    )
    assert positive_counts[True] == 100_000
    assert positive_counts[False] < 400
