"""Toxicity scoring with logistic regression over hashed word n-grams and skip-grams.

Each binary feature indicates the presence of a word, or of a word pair at a distance of one to three.
Features use the full 64-bit hash: in a smaller hash space, long clean texts would collide with toxic features
by chance. L1 regularisation keeps the model sparse enough to broadcast, so scoring needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.llm.ftrl import (
    FEATURES_SCHEMA,
    Ftrl,
    SparseRows,
    sample_labelled_docs,
    margins_to_probabilities,
)
from feedtide.llm.tasks import map_chunks, map_texts, select_texts
from feedtide.llm.words import Words, distinct
from feedtide.operators.skew import spread

THRESHOLD = 0.5
LEARNER = Ftrl(alpha=0.5, l1=0.5, l2=0.02, epochs=20)
_NGRAM_OFFSETS = ((0,), (0, 1), (0, 2), (0, 3))


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the hashes of the features with non-zero weights, their weights, and the bias."""

    features: pd.Index
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return margins_to_probabilities(
            _build_binary_features(texts, self.features).times(self.weights) + self.bias
        )[0]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 6_000,
    max_bytes: int = 24 << 20,
    max_features: int = 1 << 15,
    learner: Ftrl = LEARNER,
) -> ToxicityModel:
    """Fit a model on the texts of ``docs`` and their ``labels`` (``doc_id``, ``toxic``: 0, 1 or null for unknown).

    The training sample is capped at ``max_rows`` texts and ``max_bytes``; see ``sample_labelled_docs``. The
    ``max_features`` most discriminative features are selected and scaled by their log-count ratio (Wang and
    Manning, 2012). Examples are reweighted to match the class balance of the corpus. If there are no toxic
    examples, every score is 0.
    """
    sample_df = sample_labelled_docs(
        docs,
        labels.select("doc_id", (F.col("toxic") == 1).alias("label")),
        max_rows,
        max_bytes,
    )
    num_toxic, num_clean = sample_df.agg(
        F.count_if("label"), F.count_if(~F.col("label"))
    ).first()
    if not num_toxic:
        return ToxicityModel(
            pd.Index([], np.uint64), np.zeros((1, 0)), np.array([[-np.inf]])
        )
    sample_df = spread(sample_df)
    features, scale = _select_features(sample_df, num_toxic, num_clean, max_features)

    def extract_features(chunk: pa.RecordBatch) -> list:
        return [
            chunk["lot"],
            chunk["label"],
            chunk["label_rows"],
            *_build_binary_features(chunk["text"], features).to_arrow(),
        ]

    schema = f"lot double, label boolean, label_rows bigint, {FEATURES_SCHEMA}"
    examples = map_chunks(sample_df, extract_features, schema).toArrow().sort_by("lot")
    feature_matrix = SparseRows.from_arrow(examples)
    targets = examples["label"].to_numpy()
    sample_weights = examples["label_rows"].to_numpy() / np.where(
        targets, num_toxic, num_clean
    )
    feature_matrix = SparseRows(
        feature_matrix.bounds,
        feature_matrix.coordinates,
        scale[feature_matrix.coordinates],
    )
    weights, bias = learner.fit(
        feature_matrix,
        targets[None],
        len(features),
        sample_weights / sample_weights.min(),
    )
    nonzero_mask = weights[0] != 0
    return ToxicityModel(
        features[nonzero_mask], (weights * scale)[:, nonzero_mask], bias
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and the full-text ``score`` for each row. Null or empty text is scored on the bias alone."""
    return select_texts(docs).select("doc_id", _score(docs, model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` whose toxicity score is below ``threshold``."""
    return spread(docs).where(_score(docs, model) < threshold)


def _score(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        lambda texts: [broadcast_model.value.scores(texts)], "score double"
    )["score"]


def _iter_feature_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram pattern, yield the document index and hash of every occurrence."""
    words = Words.normalised(texts)
    return (
        (words.owners[starts], hashes)
        for starts, hashes in map(words.grams, _NGRAM_OFFSETS)
    )


def _build_binary_features(texts: pa.Array, features: pd.Index) -> SparseRows:
    """Build a sparse binary matrix indicating which ``features`` occur in each text."""
    lookups = (
        (doc_idx, features.get_indexer(hashes))
        for doc_idx, hashes in _iter_feature_hashes(texts)
    )
    doc_feature_keys = distinct(
        np.concatenate(
            [
                doc_idx[feature_idx >= 0] << 32 | feature_idx[feature_idx >= 0]
                for doc_idx, feature_idx in lookups
            ]
        )
    )
    row_offsets = np.searchsorted(doc_feature_keys, np.arange(len(texts) + 1) << 32)
    return SparseRows(
        row_offsets,
        doc_feature_keys.astype(np.int32),
        np.ones(len(doc_feature_keys), np.float32),
    )


def _select_features(
    sample_df: DataFrame, num_toxic: int, num_clean: int, max_features: int
) -> tuple[pd.Index, np.ndarray]:
    """Return the most discriminative features that occur in at least two texts, and their absolute log-count ratios."""

    def count_doc_frequencies(chunk: pa.RecordBatch) -> list:
        doc_idx, hashes = map(
            np.concatenate, zip(*_iter_feature_hashes(chunk["text"]), strict=True)
        )
        codes, features = pd.factorize(hashes)
        doc_feature_keys = distinct(doc_idx << 32 | codes)
        codes, is_toxic = (
            doc_feature_keys.astype(np.int32),
            np.asarray(chunk["label"])[doc_feature_keys >> 32],
        )
        counts = (
            np.bincount(codes[class_mask], minlength=len(features))
            for class_mask in (is_toxic, ~is_toxic)
        )
        return [features.view(np.int64), *counts]

    # Smooth each feature's counts with one pseudo-document, split according to the sample's class prior.
    toxic_prior = (num_toxic + 1) / (num_toxic + num_clean + 2)
    log_count_ratio = F.log(
        (F.col("toxic") / toxic_prior + 1) / (F.col("clean") / (1 - toxic_prior) + 1)
    )
    frequency_diff = F.col("toxic") / toxic_prior - F.col("clean") / (1 - toxic_prior)
    top_features = (
        map_chunks(
            sample_df.select("text", "label"),
            count_doc_frequencies,
            "feature bigint, toxic int, clean int",
        )
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(F.col("toxic") + F.col("clean") >= 2)
        .orderBy(F.desc(frequency_diff * log_count_ratio), "feature")
        .limit(max_features)
        .select("feature", F.abs(log_count_ratio).cast("float").alias("scale"))
        .toArrow()
    )
    return (
        pd.Index(top_features["feature"].to_numpy().view(np.uint64)),
        top_features["scale"].to_numpy(),
    )
