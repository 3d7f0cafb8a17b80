import random
from collections import Counter
from datetime import UTC, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from feedtide.models.clusters import cluster
from feedtide.models.flags import (
    load_flag_models,
    score_flags,
    train_flag_models,
    with_features,
)
from feedtide.models.themes import compute_theme_shares
from feedtide.operators.metrics import FLAG_FIELDS
from feedtide.plans.learning import queries
from tests.compare import collect_dicts, collect_sorted_tuples
from tests.feed import read_first_sightings, make_df, make_sighting, write_tables

CUTOFF = datetime(2024, 1, 25, tzinfo=UTC)


def log_loss(actual, probability):
    return -np.mean(np.log(np.where(actual, probability, 1 - probability)))


def test_flag_models_meet_auc_and_log_loss_targets_on_holdout(spark, sample_dir):
    posts = read_first_sightings(sample_dir)
    scores = collect_dicts(queries.learn_content_flags(spark, sample_dir))
    holdout_labels = {
        (post["id"], flag): post[flag]
        for post in posts
        if post["arrival_ts"] >= CUTOFF
        for flag in FLAG_FIELDS
    }
    assert {(row["id"], row["flag"]): row["actual"] for row in scores} == holdout_labels
    for flag in FLAG_FIELDS:
        labeled = pd.DataFrame(
            [row for row in scores if row["flag"] == flag and row["actual"] is not None]
        )
        positive_scores = labeled.probability[labeled.actual].to_numpy()
        negative_scores = labeled.probability[~labeled.actual].to_numpy()
        assert np.mean(positive_scores[:, None] > negative_scores) >= 0.75
        base_rate = np.mean(
            [
                post[flag]
                for post in posts
                if post["arrival_ts"] < CUTOFF and post[flag] is not None
            ]
        )
        assert log_loss(labeled.actual, labeled.probability) < log_loss(
            labeled.actual, base_rate
        )


def test_reloaded_models_produce_same_scores_even_for_unseen_flag(spark, tmp_path):
    train_df = with_features(
        make_df(spark, "post_sightings", [make_sighting("a", title="x", over_18=False)])
    )
    holdout_df = with_features(
        make_df(
            spark,
            "post_sightings",
            [make_sighting("bare"), make_sighting("new", title="y", domain="z")],
        )
    )
    scores = collect_sorted_tuples(
        score_flags(holdout_df, train_flag_models(train_df, str(tmp_path)))
    )
    assert len(scores) == 4 and all(0 < row[-1] < 1 for row in scores)
    assert (
        collect_sorted_tuples(score_flags(holdout_df, load_flag_models(str(tmp_path))))
        == scores
    )


def test_holdout_posts_do_not_leak_into_training(spark, awkward_dir, tmp_path):
    posts = read_first_sightings(awkward_dir)
    for post in posts:
        if post["arrival_ts"] >= CUTOFF:
            post.update(dict.fromkeys(FLAG_FIELDS, True), arrival_ts=CUTOFF)
    modified_dir = write_tables(tmp_path, post_sightings=posts)
    for query, keys, prediction_col in (
        (queries.learn_content_flags, ("id", "flag"), "probability"),
        (queries.forecast_hourly_posts, ("hour_start",), "forecast"),
    ):
        original, modified = (
            collect_sorted_tuples(query(spark, data_dir), *keys, prediction_col)
            for data_dir in (awkward_dir, modified_dir)
        )
        assert [row[-1] for row in original] == pytest.approx(
            [row[-1] for row in modified], abs=1e-9
        )


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_error_is_within_tolerance_of_hourly_mean_baseline(
    spark, data_root, size
):
    arrivals = (post["arrival_ts"] for post in read_first_sightings(data_root / size))
    counts = Counter(ts.replace(minute=0, second=0, microsecond=0) for ts in arrivals)
    train_hours = [
        CUTOFF - timedelta(hours=lag + 1)
        for lag in range((CUTOFF - min(counts)) // timedelta(hours=1))
    ]
    results = collect_sorted_tuples(
        queries.forecast_hourly_posts(spark, str(data_root / size))
    )
    hours, actual, baseline, forecast = map(np.array, zip(*results, strict=True))
    assert list(hours) == [CUTOFF + timedelta(hours=step) for step in range(96)]
    assert list(actual) == [counts[hour] for hour in hours]
    hourly_means = [
        np.mean(
            [
                counts[train_hour]
                for train_hour in train_hours
                if train_hour.hour == hour.hour
            ]
        )
        for hour in hours
    ]
    assert baseline == pytest.approx(hourly_means)
    assert forecast.min() >= 0
    assert np.linalg.norm(forecast - actual) <= 1.1 * np.linalg.norm(baseline - actual)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_communities_form_five_compact_clusters(spark, data_root, size):
    posts = pd.DataFrame(read_first_sightings(data_root / size))
    flags_by_community = (
        posts.assign(text=posts.domain.str.startswith("self."))[[*FLAG_FIELDS, "text"]]
        .eq(True)
        .groupby(posts.subreddit)
    )
    results = np.array(
        [
            row[1:]
            for row in collect_sorted_tuples(
                queries.cluster_communities(spark, str(data_root / size))
            )
        ]
    )
    assert results[:, :4] == pytest.approx(
        np.column_stack([flags_by_community.size(), flags_by_community.mean() * 100])
    )

    points, labels = np.column_stack([np.log(results[:, 0]), results[:, 1:4]]), results[
        :, 4
    ].astype(int)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    assert ((points - centroids[labels]) ** 2).sum() <= 0.6 * (points**2).sum()
    assert (
        np.mean(
            np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == labels
        )
        >= 0.95
    )


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_cluster_count_matches_distinct_point_count(spark, distinct):
    df = spark.range(200).withColumn(
        "size", F.pow(10, F.least("id", F.lit(distinct - 1)))
    )
    assert (
        cluster(df, [F.col("size"), F.lit(1.0)], 5)
        .select("cluster_id")
        .distinct()
        .count()
        == distinct
    )


def test_recovers_synthetic_themes(spark):
    rng = random.Random(0)
    stems = {"garden": ["leaf"], "harbour": ["boat"], "both": ["leaf", "boat"]}
    posts = [make_sighting("bare", subreddit="untitled", score=0)]
    for i in range(1_800):
        community = rng.choice(list(stems))
        stem = rng.choice(stems[community])
        title = " ".join(["The", *(f"{stem}{rng.randrange(100)}" for _ in range(4))])
        posts.append(
            make_sighting(f"p{i}", subreddit=community, title=title, score=i % 5)
        )
    shares = pd.DataFrame(
        collect_dicts(
            compute_theme_shares(
                make_df(spark, "post_sightings", posts), ["subreddit", "score"], 2
            )
        )
    )
    shares["stem"] = [
        "/".join({word[:4] for word in label.split()}) for label in shares.theme_words
    ]
    assert shares.groupby("stem").posts.sum().to_dict() == {
        "leaf": len(posts),
        "boat": len(posts),
    }
    leaf_shares = (
        shares[shares.stem == "leaf"].groupby("subreddit").percentage.mean().to_dict()
    )
    assert leaf_shares == pytest.approx(
        {"garden": 100, "harbour": 0, "both": 50, "untitled": np.nan},
        abs=6,
        nan_ok=True,
    )


def test_recovers_rare_word_theme_in_large_vocabulary(spark):
    rng = random.Random(0)
    common_word_titles = [
        " ".join(f"leaf{(100 * i + j) % 6_000}" for j in range(100)) for i in range(720)
    ]
    rare_word_titles = [
        " ".join(f"boat{word_id}" for word_id in rng.sample(range(1_500), 50))
        for _ in range(120)
    ]
    posts = [
        make_sighting(f"{community}{i}", subreddit=community, title=title, score=i % 7)
        for community, titles in (
            ("garden", common_word_titles),
            ("harbour", rare_word_titles),
        )
        for i, title in enumerate(titles)
    ]
    shares = pd.DataFrame(
        collect_dicts(
            compute_theme_shares(
                make_df(spark, "post_sightings", posts), ["subreddit", "score"], 4
            )
        )
    )
    boat_shares = (
        shares[shares.theme_words.str.count("boat") > 3]
        .groupby("subreddit")
        .percentage.sum()
        / 7
    )
    assert boat_shares.to_dict() == pytest.approx({"garden": 0, "harbour": 100}, abs=6)


def test_theme_shares_sum_to_100_for_single_title(spark):
    shares_df = compute_theme_shares(
        make_df(spark, "post_sightings", [make_sighting("a", title="just one")]),
        ["id"],
        2,
    )
    assert sum(row["percentage"] for row in collect_dicts(shares_df)) == pytest.approx(
        100
    )


def test_theme_shares_sum_to_100_per_community_and_day(spark, sample_dir):
    posts = (
        post
        for post in read_first_sightings(sample_dir)
        if post["subreddit"] is not None
    )
    groups = pd.DataFrame(
        collect_dicts(queries.title_topics(spark, sample_dir))
    ).groupby(["subreddit", "day"])
    assert groups.posts.max().to_dict() == Counter(
        (post["subreddit"], post["arrival_ts"].date()) for post in posts
    )
    assert set(groups.theme_words.nunique()) == {8}
    totals = groups.percentage.sum(min_count=1)
    assert totals.notna().mean() > 0.9
    assert totals.dropna().to_numpy() == pytest.approx(100)
