"""Score documents by masked pseudo-likelihood (Salazar et al., 2020).

Each word is masked in turn and predicted from its left and right context; the document's score is the sum
of the log-probabilities. Words are hashed into buckets, so none is out of vocabulary. Frequent buckets get
their own symbol in the network's vocabulary. Rarer buckets are grouped by frequency into shared symbols and
split each symbol's probability in proportion to their counts. Counting and training both use the full corpus.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtide.llm.tasks import map_chunks, sum_partition_vectors, select_texts
from feedtide.llm.window_network import (
    BOUNDARY_SYMBOL,
    CONTEXT_OFFSETS,
    NUM_PARAMETERS,
    SYMBOLS_PER_CLASS,
    VOCAB_SIZE,
    WindowNetwork,
)
from feedtide.llm.words import WHITESPACE, Words

_BITS = 20
_BUCKETS = 1 << _BITS
_SMOOTHING = 0.05
_BATCH_WORDS = 1024


@dataclass(frozen=True)
class MaskedModel:
    """A masked language model: the ``network``, plus each bucket's symbol and log-probability given that symbol."""

    network: WindowNetwork
    symbols: np.ndarray
    log_shares: np.ndarray

    def scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the word count and pseudo-log-likelihood of each text."""
        words = Words(texts, WHITESPACE)
        log_probs = self.log_shares[_hash_buckets(words)].astype(np.float64)
        for batch, contexts, targets in _iter_batches(
            words, self.symbols, np.arange(len(words))
        ):
            log_probs[batch] += self.network.log_probabilities(contexts, targets)
        return words.counts, np.bincount(words.owners, log_probs, len(texts))


def fit_masked_model(
    docs: DataFrame,
    epochs: int = 1,
    merges_per_epoch: int = 4,
    learning_rate: float = 0.1,
) -> MaskedModel:
    """Count word frequencies, then train a masked language model on all words in ``docs``.

    Each epoch hash-partitions the documents into ``merges_per_epoch`` shards. For each shard in turn, every task
    runs Adagrad on its documents from the shared parameters, and the updates are averaged, weighted by word count.
    """
    texts = select_texts(docs)
    counts = (
        sum_partition_vectors(texts, _count_buckets, _BUCKETS, np.int64) + _SMOOTHING
    )
    ranked_buckets = np.argsort(-counts, kind="stable")
    num_frequent = VOCAB_SIZE - SYMBOLS_PER_CLASS
    symbols = np.empty(_BUCKETS, np.int16)
    # Rare buckets share the symbols of the last class, binned into geometrically growing rank ranges.
    rare_bins = np.searchsorted(
        np.geomspace(num_frequent, _BUCKETS, SYMBOLS_PER_CLASS + 1)[1:-1],
        np.arange(num_frequent, _BUCKETS),
    )
    symbols[ranked_buckets] = np.append(
        np.arange(num_frequent), num_frequent + rare_bins
    )
    symbol_counts = np.bincount(symbols, counts)

    network = WindowNetwork(symbol_counts)
    symbol_table = docs.sparkSession.sparkContext.broadcast(symbols)
    for step in range(epochs * merges_per_epoch):
        epoch, shard = divmod(step, merges_per_epoch)
        shard_texts = texts.filter(
            F.pmod(F.xxhash64("doc_id", F.lit(epoch)), F.lit(merges_per_epoch)) == shard
        )
        train_partition = partial(
            _train, network, symbol_table, learning_rate / np.sqrt(step + 1)
        )
        updates = sum_partition_vectors(
            shard_texts, train_partition, NUM_PARAMETERS + 1, np.float32
        )
        network.parameters += updates[:-1] / max(updates[-1], 1)
    return MaskedModel(
        network, symbols, np.log(counts / symbol_counts[symbols]).astype(np.float32)
    )


def score_pseudo_likelihood(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, total ``log_likelihood`` and per-word ``pseudo_perplexity``.

    Words are split on ASCII whitespace, with A-Z lowercased. A null, empty or blank text has a
    log-likelihood of 0 and a null perplexity. Identical texts get the same score, up to rounding.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_chunk(chunk: pa.RecordBatch) -> list:
        return [chunk["doc_id"], *broadcast_model.value.scores(chunk["text"])]

    scored = map_chunks(
        select_texts(docs),
        score_chunk,
        "doc_id bigint, n_words bigint, log_likelihood double",
    )
    return scored.withColumn(
        "pseudo_perplexity", F.exp(-F.try_divide("log_likelihood", "n_words"))
    )


def _hash_buckets(words: Words) -> np.ndarray:
    return (words.hashes >> np.uint64(64 - _BITS)).view(np.int64)


def _count_buckets(counts: np.ndarray, chunks: Iterator[pa.Array]) -> None:
    for texts in chunks:
        np.add.at(counts, _hash_buckets(Words(texts, WHITESPACE)), 1)


def _train(
    start: WindowNetwork,
    table: Broadcast,
    learning_rate: float,
    updates: np.ndarray,
    chunks: Iterator[pa.Array],
) -> None:
    """Run Adagrad and fill ``updates`` with the parameter deltas times the word count, followed by that count."""
    network = copy.deepcopy(start)
    squared_grad_sum = np.ones(NUM_PARAMETERS, np.float32)
    num_words = 0
    for texts in chunks:
        words = Words(texts, WHITESPACE)
        for _, contexts, targets in _iter_batches(
            words, table.value, np.random.default_rng(num_words).permutation(len(words))
        ):
            gradient = network.gradient(contexts, targets)
            squared_grad_sum += gradient * gradient
            network.parameters -= (
                np.float32(learning_rate) * gradient / np.sqrt(squared_grad_sum)
            )
        num_words += len(words)
    updates[:-1], updates[-1] = (
        network.parameters - start.parameters
    ) * num_words, num_words


def _iter_batches(
    words: Words, symbols: np.ndarray, order: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of word indices, context symbols and target symbols."""
    padding = max(CONTEXT_OFFSETS)
    padded_indices = np.arange(len(words)) + padding * (words.owners + 1)
    sequence = np.full(len(words) + padding * (len(words.counts) + 1), BOUNDARY_SYMBOL)
    sequence[padded_indices] = symbols[_hash_buckets(words)]
    for start in range(0, len(order), _BATCH_WORDS):
        batch = order[start : start + _BATCH_WORDS]
        yield batch, sequence[padded_indices[batch, None] + CONTEXT_OFFSETS], sequence[
            padded_indices[batch]
        ]
