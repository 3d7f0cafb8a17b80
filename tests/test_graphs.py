import random
from collections import Counter

import numpy as np
import pytest

from feedtide.operators.graphs import find_roots, connected_components, page_rank
from feedtide.plans.networks.queries import community_influence
from tests.compare import collect_sorted_tuples
from tests.feed import read_first_sightings


def reference_page_rank(nodes, weights):
    matrix = np.array(
        [[weights.get((source, target), 0) for target in nodes] for source in nodes],
        float,
    )
    matrix[matrix.sum(axis=1) == 0] = 1
    ranks = np.full(len(nodes), 1 / len(nodes))
    for _ in range(20):
        ranks = 0.15 / len(nodes) + 0.85 * ranks @ (
            matrix / matrix.sum(axis=1, keepdims=True)
        )
    return pytest.approx(dict(zip(nodes, ranks, strict=True)), abs=1e-12)


def test_find_roots_resolves_chains_and_returns_null_for_cycles(spark):
    chain_edges = [(f"n{depth}", f"n{depth - 1}") for depth in range(1, 41)]
    cyclic_edges = [("own", "own"), ("x", "y"), ("y", "z"), ("z", "x"), ("tail", "x")]
    roots_df = find_roots(
        spark.createDataFrame(chain_edges + cyclic_edges, "id string, parent string")
    )
    expected = [(f"n{depth}", "n0", depth) for depth in range(1, 41)] + [
        (node, None, None) for node, _ in cyclic_edges
    ]
    assert collect_sorted_tuples(roots_df) == sorted(expected)


def test_connected_components_of_long_path_star_and_pair(spark):
    path = random.Random(0).sample([f"p{i:02}" for i in range(60)], 60)
    star = [f"s{i}" for i in range(30)]
    edges = [
        *zip(path, path[1:], strict=False),
        *(("s5", node) for node in star),
        ("x", ""),
        ("", "x"),
        ("own", "own"),
    ]
    components = dict(
        collect_sorted_tuples(
            connected_components(spark.createDataFrame(edges, "a string, b string"))
        )
    )
    assert components == dict.fromkeys(path, "p00") | dict.fromkeys(star, "s0") | {
        "x": "",
        "": "",
    }


@pytest.mark.usefixtures("like_a_cluster")
def test_page_rank_without_dangling_nodes(spark):
    nodes = ["", "a", "b"]
    weights = {("", "a"): 3, ("", "b"): 1, ("a", ""): 1, ("b", "a"): 2}
    edges = [(*endpoints, weight) for endpoints, weight in weights.items()]
    ranks_df = page_rank(
        spark.createDataFrame(zip(nodes), "node string"),
        spark.createDataFrame(edges, "source string, target string, weight long"),
    )
    assert dict(collect_sorted_tuples(ranks_df, "node", "rank")) == reference_page_rank(
        nodes, weights
    )


def test_community_influence(spark, sample_dir):
    posts = [
        post
        for post in read_first_sightings(sample_dir)
        if post["subreddit"] is not None
    ]
    subreddit_by_post_id = {post["id"]: post["subreddit"] for post in posts}
    edges = (
        (post["subreddit"], subreddit_by_post_id.get(post["crosspost_parent"]))
        for post in posts
    )
    weights = Counter(
        (source, target) for source, target in edges if target not in (None, source)
    )
    actual = collect_sorted_tuples(community_influence(spark, sample_dir))
    assert {name: rank for name, rank, *_ in actual} == reference_page_rank(
        sorted(set(subreddit_by_post_id.values())), weights
    )
    for name, _, in_weight, out_weight in actual:
        assert in_weight == sum(
            weight for (_, target), weight in weights.items() if target == name
        )
        assert out_weight == sum(
            weight for (source, _), weight in weights.items() if source == name
        )
