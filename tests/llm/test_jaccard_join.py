import random
from itertools import combinations

import numpy as np
import pytest

from feedtide.llm.count_tree import CountTree, build_count_vector, verify_similarity
from feedtide.llm.jaccard_join import SimilarityConfig, find_near_duplicate_components
from tests.llm.corpus import (
    sort_rows,
    apply_random_edits,
    make_documents_df,
    make_edge_case_rows,
    random_text,
    split_words,
)


def components(nodes, edges):
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted([labels[src], labels[dst]])
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def meets_jaccard_threshold(left, right, percent=80):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def reference_clusters(rows):
    def build_shingles(words):
        return {
            tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, 1))
        } - {()}

    shingle_rows = [
        (doc_id, build_shingles(split_words(text))) for doc_id, text in rows
    ]
    rows_with_id = [row for row in shingle_rows if row[0] is not None]
    labels = components(
        dict(rows_with_id),
        [
            (a[0], b[0])
            for a, b in combinations(rows_with_id, 2)
            if meets_jaccard_threshold(a[1], b[1])
        ],
    )
    return [
        (doc_id, len(shingles), labels.get(doc_id)) for doc_id, shingles in shingle_rows
    ]


def corpus():
    texts = [
        apply_random_edits(random_text(base, 60 + 40 * base), copy, copy % 5)
        for base in range(4)
        for copy in range(25)
    ]
    # Near duplicates (some repeated) of a text not in the corpus, then a transitive chain with disjoint endpoints.
    texts += [
        apply_random_edits(random_text("absent", 150), copy // 2, 2)
        for copy in range(30)
    ]
    texts += [
        " ".join(random_text("chain", 400).split()[start : start + 100])
        for start in range(0, 200, 8)
    ]
    # Pairs exactly at and just below the 80% Jaccard threshold.
    texts += [
        " ".join(random_text(prefix_length, 104).split()[:size])
        for prefix_length in (84, 83)
        for size in (104, prefix_length)
    ]
    texts += [
        "a b c",
        "A  b\nC",
        "b a c",
        "a b c d",
        "a a a a a a",
        "a a a a a",
        "É",
        "é",
    ]
    texts += [random_text(seed, 8, vocabulary=2) for seed in range(40)]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts)) + make_edge_case_rows() + [(None, texts[0])]


@pytest.mark.parametrize("percent", [50, 80, 100])
@pytest.mark.parametrize("stride", [1, 1 << 10])
def test_count_tree_components_match_brute_force(percent, stride):
    rng = random.Random(percent)
    bases = [rng.sample(range(2000), 300) for _ in range(6)]
    sets = [
        set(rng.choice(bases)[: 300 - num_replaced]) | set(range(-num_replaced, 0))
        for num_replaced in rng.choices(range(90), k=120)
    ]
    # The large stride maps all tokens to one bucket, overflowing its count.
    arrays = [
        np.array(sorted(stride * (token + 100) for token in tokens), np.uint64)
        for tokens in sets
    ]
    vectors = [build_count_vector(tokens, rng.choice([128, 512])) for tokens in arrays]
    tree = CountTree(vectors, list(map(len, sets)), percent)
    nodes = np.arange(len(sets))
    labels = tree.connect(
        nodes,
        lambda left, right: verify_similarity(arrays[left], arrays[right], percent),
    )
    expected_edges = [
        (left, right)
        for left, right in combinations(nodes, 2)
        if meets_jaccard_threshold(sets[left], sets[right], percent)
    ]
    assert dict(enumerate(labels)) == components(nodes, expected_edges)


def test_similarity_bound_prunes_unrelated_sets_without_verification():
    vectors = [
        build_count_vector(tokens, 128)
        for tokens in np.random.default_rng(0).integers(0, 1 << 63, (200, 500), "u8")
    ]
    assert (
        CountTree(vectors, [500] * 200, 80).connect(np.arange(200)) == np.arange(200)
    ).all()


def test_empty_sets_are_not_similar_to_each_other():
    empty_vector = build_count_vector(np.empty(0, np.uint64), 64)
    assert CountTree([empty_vector] * 2, [0, 0], 80).connect(np.arange(2)).tolist() == [
        0,
        1,
    ]


def test_near_duplicate_components_match_all_pairs_reference(spark):
    assert sort_rows(
        find_near_duplicate_components(make_documents_df(spark, corpus())).collect()
    ) == sort_rows(reference_clusters(corpus()))


def test_components_are_independent_of_tile_size(spark):
    components_df = find_near_duplicate_components(
        make_documents_df(spark, corpus()), SimilarityConfig(tile_documents=3)
    )
    assert sort_rows(components_df.collect()) == sort_rows(reference_clusters(corpus()))
