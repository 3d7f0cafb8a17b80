"""A small NumPy neural network that predicts a symbol from its left and right context.

The context embeddings are concatenated and passed through one hidden layer. The vocabulary is arranged in a
square grid, and the network predicts the row, then the column conditioned on the row (Li et al., 2016). This
replaces one large softmax with two small ones. Both use the corpus frequencies as priors.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

SYMBOLS_PER_CLASS = 64
VOCAB_SIZE = SYMBOLS_PER_CLASS * SYMBOLS_PER_CLASS
# Padding symbol for positions before the start or after the end of a text.
BOUNDARY_SYMBOL = VOCAB_SIZE
CONTEXT_OFFSETS = (-2, -1, 1, 2)

_EMBEDDING, _HIDDEN = 16, 32
_MAX_LOGIT = 40


class Layers(NamedTuple):
    """Per-layer parameters, gradients or shapes."""

    embeddings: np.ndarray
    hidden: np.ndarray
    shifts: np.ndarray
    outputs: np.ndarray


# ``shifts`` holds the hidden-layer biases: one vector for predicting the row, and one per row for the column.
_SHAPES = Layers(
    (VOCAB_SIZE + 1, _EMBEDDING),
    (len(CONTEXT_OFFSETS) * _EMBEDDING, _HIDDEN),
    (SYMBOLS_PER_CLASS + 1, _HIDDEN),
    (2, _HIDDEN, SYMBOLS_PER_CLASS),
)
_LAYER_END_OFFSETS = np.cumsum([np.prod(shape) for shape in _SHAPES])
NUM_PARAMETERS = int(_LAYER_END_OFFSETS[-1])


def unflatten_layers(vector: np.ndarray) -> Layers:
    """Return per-layer views into a flat vector of length ``NUM_PARAMETERS``."""
    return Layers(*map(np.reshape, np.split(vector, _LAYER_END_OFFSETS[:-1]), _SHAPES))


class WindowNetwork:
    """Predicts a symbol from its context window.

    Before training, the predicted probabilities are proportional to ``counts``, which must be positive.
    """

    def __init__(self, counts: np.ndarray) -> None:
        grid = counts.reshape(SYMBOLS_PER_CLASS, SYMBOLS_PER_CLASS)
        priors = np.vstack([grid, grid.sum(axis=1)])
        self._priors = (priors / priors.sum(axis=1, keepdims=True)).astype(np.float32)
        self.parameters = (
            np.random.default_rng(0).normal(0, 0.1, NUM_PARAMETERS).astype(np.float32)
        )
        unflatten_layers(self.parameters).outputs[:] = 0

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-probability of each target given its context."""
        example_idx = np.arange(len(targets))
        return sum(
            np.log(probs[example_idx, labels])
            for labels, _, probs in self._forward(contexts, targets)[1]
        )

    def gradient(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the summed negative log-likelihood, in the same layout as ``parameters``."""
        gradient = np.zeros_like(self.parameters)
        example_idx = np.arange(len(targets))
        layers = unflatten_layers(self.parameters)
        layer_grads = unflatten_layers(gradient)
        inputs, levels = self._forward(contexts, targets)
        hidden_deltas = []
        for level, (labels, activations, logit_grads) in enumerate(levels):
            logit_grads[example_idx, labels] -= 1
            layer_grads.outputs[level] = activations.T @ logit_grads
            hidden_deltas.append(
                (logit_grads @ layers.outputs[level].T)
                * (1 - activations * activations)
            )
        layer_grads.shifts[SYMBOLS_PER_CLASS] = hidden_deltas[0].sum(axis=0)
        _scatter_add_rows(
            layer_grads.shifts, targets // SYMBOLS_PER_CLASS, hidden_deltas[1]
        )
        total_delta = hidden_deltas[0] + hidden_deltas[1]
        layer_grads.hidden[:] = inputs.T @ total_delta
        _scatter_add_rows(
            layer_grads.embeddings, contexts.ravel(), total_delta @ layers.hidden.T
        )
        return gradient

    def _forward(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, list[tuple]]:
        """Return the embedded inputs and, for the row and column levels, the labels, activations and probabilities."""
        layers = unflatten_layers(self.parameters)
        inputs = layers.embeddings.take(contexts, axis=0).reshape(len(targets), -1)
        pre_activations, (row, column), levels = (
            inputs @ layers.hidden,
            np.divmod(targets, SYMBOLS_PER_CLASS),
            [],
        )
        for output_weights, condition_idx, labels in zip(
            layers.outputs, (SYMBOLS_PER_CLASS, row), (row, column), strict=True
        ):
            activations = np.tanh(
                pre_activations + layers.shifts.take(condition_idx, axis=0)
            )
            scores = activations @ output_weights
            np.exp(scores.clip(-_MAX_LOGIT, _MAX_LOGIT, out=scores), out=scores)
            scores *= self._priors.take(condition_idx, axis=0)
            scores *= 1 / (scores @ np.ones((SYMBOLS_PER_CLASS, 1), scores.dtype))
            levels.append((labels, activations, scores))
        return inputs, levels


def _scatter_add_rows(
    matrix: np.ndarray, row_idx: np.ndarray, values: np.ndarray
) -> None:
    """Add ``values`` to the rows of ``matrix`` at ``row_idx``, in place.

    ``np.add.at`` is fast only on flat arrays, and viewing float pairs as complex numbers halves its work.
    """
    complex_dtype = np.result_type(matrix.dtype, np.complex64)
    width = matrix.shape[1] // 2
    np.add.at(
        matrix.view(complex_dtype).ravel(),
        (row_idx[:, None] * width + np.arange(width)).ravel(),
        values.view(complex_dtype).ravel(),
    )
