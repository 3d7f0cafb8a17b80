import random

import numpy as np
import pytest

from feedtide.llm.pseudo_likelihood import fit_masked_model, score_pseudo_likelihood
from feedtide.llm.window_network import (
    CONTEXT_OFFSETS,
    NUM_PARAMETERS,
    VOCAB_SIZE,
    WindowNetwork,
)
from tests.llm.corpus import make_documents_df, make_edge_case_rows, split_words


def random_network():
    rng = np.random.default_rng(1)
    network = WindowNetwork(rng.uniform(1, 50, VOCAB_SIZE))
    network.parameters = rng.normal(0, 0.3, NUM_PARAMETERS)
    return network


def make_word_pair_text(seed, num_pairs):
    """Generate synthetic text of word pairs in which each left word maps to a unique right word."""
    return " ".join(
        f"left{pair_id} right{pair_id}"
        for pair_id in random.Random(seed).choices(range(40), k=num_pairs)
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_masked_model(
        make_documents_df(
            spark,
            [(doc_id, make_word_pair_text(doc_id, 1000)) for doc_id in range(400)],
        )
    )


def test_probabilities_sum_to_one_over_vocabulary():
    contexts = np.tile([5, 900, VOCAB_SIZE, 17], (VOCAB_SIZE, 1))
    assert np.exp(
        random_network().log_probabilities(contexts, np.arange(VOCAB_SIZE))
    ).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences():
    network = random_network()
    rng = np.random.default_rng(2)
    contexts = rng.integers(0, 30, (50, len(CONTEXT_OFFSETS)))
    targets = rng.integers(0, VOCAB_SIZE, 50)
    step = rng.normal(0, 1e-7, NUM_PARAMETERS)
    expected = network.gradient(contexts, targets) @ step
    initial_log_likelihood = network.log_probabilities(contexts, targets).sum()
    network.parameters += step
    assert initial_log_likelihood - network.log_probabilities(
        contexts, targets
    ).sum() == pytest.approx(expected, rel=1e-3)


def test_scores_unseen_text_using_bidirectional_context(spark, model):
    fluent = make_word_pair_text("unseen", 300)
    shuffled = " ".join(random.Random(0).sample(fluent.split(), 600))
    scores_df = score_pseudo_likelihood(
        make_documents_df(spark, [(0, fluent), (1, shuffled), (2, "never seen words")]),
        model,
    )
    perplexities = [
        row.pseudo_perplexity for row in scores_df.orderBy("doc_id").collect()
    ]
    # With unidirectional context, every second word would have 40 candidates, giving a perplexity above 6.
    assert perplexities[0] < 3 and perplexities[1] > 80 and perplexities[2] > 1e5


def test_scores_edge_case_rows(spark, model):
    scores = score_pseudo_likelihood(
        make_documents_df(spark, make_edge_case_rows()), model
    ).collect()
    assert sorted(row.n_words for row in scores) == sorted(
        len(split_words(text)) for _, text in make_edge_case_rows()
    )
    assert all(-np.inf < row.log_likelihood < 0 for row in scores if row.n_words)
    assert {
        (row.log_likelihood, row.pseudo_perplexity) for row in scores if not row.n_words
    } == {(0, None)}
