"""Sparse logistic regression with FTRL-proximal (McMahan et al., 2013), and sampling of labelled training data."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtide.llm.words import positions
from feedtide.operators.skew import join_lookup_table
from feedtide.scratch import materialize

FEATURES_SCHEMA = "coordinates array<int>, amounts array<float>"


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return a deterministic, materialized sample of full texts, stratified by label.

    The output has ``text``, ``label``, ``lot`` (the sampling key) and ``label_rows`` (the label's total row count).
    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are ignored. The sample is capped at
    ``max_rows`` rows and ``max_bytes`` of text, and excludes texts larger than ``max_bytes // 16``. Labels are
    sampled equally until their rows run out, and texts are deduplicated within each label.
    """
    labels = labels.select("doc_id", "label").dropna().distinct()
    with_counts = join_lookup_table(
        labels, labels.groupBy("label").agg(F.count("*").alias("label_rows")), ["label"]
    )
    # The key approximates the row's rank within its label, so taking the lowest keys balances the labels.
    sample_key = (F.xxhash64("doc_id") / 2.0**64 + 0.5) * F.col("label_rows")
    sampled_labels = (
        with_counts.withColumn("lot", sample_key)
        .orderBy("lot", "label")
        .limit(max_rows)
    )
    texts = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .filter(F.octet_length("text") <= max_bytes // 16)
        .groupBy("text", "label", "label_rows")
        .agg(F.min("lot").alias("lot"))
    )
    texts = materialize(texts, "sample")
    sizes = (
        texts.select("lot", F.octet_length("text").alias("bytes"))
        .toArrow()
        .sort_by("lot")
    )
    over_budget_keys = sizes["lot"].to_numpy()[
        np.cumsum(sizes["bytes"].to_numpy()) > max_bytes
    ]
    return texts.filter(F.col("lot") < float(over_budget_keys.min(initial=np.inf)))


@dataclass(frozen=True)
class SparseRows:
    """A CSR feature matrix. Row ``i`` spans ``bounds[i]:bounds[i + 1]`` of ``coordinates`` and ``amounts``."""

    bounds: np.ndarray
    coordinates: np.ndarray
    amounts: np.ndarray

    @classmethod
    def from_arrow(cls, table: pa.Table) -> SparseRows:
        """Build the matrix from an Arrow table with the ``FEATURES_SCHEMA`` columns."""
        indices = table["coordinates"].combine_chunks()
        values = table["amounts"].combine_chunks()
        return cls(
            indices.offsets.to_numpy(),
            indices.values.to_numpy(),
            values.values.to_numpy(),
        )

    def to_arrow(self) -> list[pa.Array]:
        """Return the ``FEATURES_SCHEMA`` columns as Arrow arrays."""
        offsets = pa.array(self.bounds, pa.int32())
        return [
            pa.ListArray.from_arrays(offsets, values)
            for values in (self.coordinates, self.amounts)
        ]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def take(self, row_indices: np.ndarray) -> SparseRows:
        """Select rows by index, in the given order."""
        counts = self.bounds[row_indices + 1] - self.bounds[row_indices]
        entries = np.repeat(self.bounds[row_indices], counts) + positions(counts)
        return SparseRows(
            np.append(0, np.cumsum(counts)),
            self.coordinates[entries],
            self.amounts[entries],
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute margins of shape (outputs, rows) from ``weights`` of shape (outputs, features)."""
        row_indices = np.repeat(np.arange(len(self)), np.diff(self.bounds))
        margins = [
            np.bincount(row_indices, w[self.coordinates] * self.amounts, len(self))
            for w in weights
        ]
        return np.array(margins, np.float64)


def margins_to_probabilities(margins: np.ndarray) -> np.ndarray:
    """Apply the sigmoid for a single output, or the softmax for multiple outputs."""
    if len(margins) == 1:
        return 0.5 + 0.5 * np.tanh(margins / 2)
    exp_margins = np.exp(margins - margins.max(axis=0))
    return exp_margins / exp_margins.sum(axis=0)


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimiser with the per-coordinate learning rate ``alpha / (beta + sqrt(sum of squared gradients))``.

    ``l1`` and ``l2`` are the elastic net penalties. They accumulate per epoch, so a weight stays exactly zero
    for any number of epochs unless its gradient outweighs ``l1``. Biases are not regularised.
    """

    alpha: float
    l1: float
    l2: float
    beta: float = 1.0
    epochs: int = 8
    batch_rows: int = 16

    def fit(
        self,
        features: SparseRows,
        targets: np.ndarray,
        num_features: int,
        sample_weight: np.ndarray | float = 1.0,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fit binary ``targets`` of shape (outputs, rows) and return the weights and biases."""
        sample_weight = np.broadcast_to(sample_weight, len(features))
        # z and n are the accumulators from the paper. The last coordinate is the bias.
        z, n = np.zeros((2, len(targets), num_features + 1))
        penalty_mask = np.arange(num_features + 1) < num_features

        def compute_weights(
            active: np.ndarray | slice, elapsed_epochs: float
        ) -> np.ndarray:
            penalty_scale = elapsed_epochs * penalty_mask[active]
            z_active = z[:, active]
            denominator = (
                self.beta + np.sqrt(n[:, active])
            ) / self.alpha + self.l2 * penalty_scale
            return (
                -np.sign(z_active)
                * np.maximum(np.abs(z_active) - self.l1 * penalty_scale, 0)
                / denominator
            )

        rng = np.random.default_rng(0)
        for epoch in range(self.epochs):
            order = rng.permutation(len(features))
            for start in range(0, len(features), self.batch_rows):
                batch_indices = order[start : start + self.batch_rows]
                batch = features.take(batch_indices)
                active, local_indices = np.unique(
                    batch.coordinates, return_inverse=True
                )
                active, batch = np.append(active, num_features), SparseRows(
                    batch.bounds, local_indices, batch.amounts
                )
                weights = compute_weights(active, epoch + start / len(features))
                errors = (
                    margins_to_probabilities(batch.times(weights) + weights[:, -1:])
                    - targets[:, batch_indices]
                )
                errors *= sample_weight[batch_indices]
                terms = np.repeat(errors, np.diff(batch.bounds), axis=1) * batch.amounts
                gradient = np.array(
                    [
                        np.bincount(local_indices, output, len(active))
                        for output in terms
                    ],
                    np.float64,
                )
                gradient[:, -1] = errors.sum(axis=1)
                n_old = n[:, active]
                n[:, active] = n_new = n_old + gradient**2
                z[:, active] += (
                    gradient - (np.sqrt(n_new) - np.sqrt(n_old)) / self.alpha * weights
                )
        weights = compute_weights(slice(None), self.epochs).astype(np.float32)
        return weights[:, :-1], weights[:, -1:]
