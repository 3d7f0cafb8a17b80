"""Language identification by multinomial logistic regression on TF-IDF character n-grams.

Letters are lowercased and each run of other characters is collapsed to one space. N-grams of one to
four characters are hashed into a fixed number of buckets, which bounds the size of the broadcast model.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtide.llm.ftrl import (
    FEATURES_SCHEMA,
    Ftrl,
    SparseRows,
    sample_labelled_docs,
    margins_to_probabilities,
)
from feedtide.llm.tasks import map_chunks, sum_partition_vectors, select_texts
from feedtide.llm.words import run_starts
from feedtide.operators.skew import spread

UNDETERMINED = "und"
MAX_LANGUAGES = 256
LEARNER = Ftrl(alpha=2.0, beta=0.1, l1=0.005, l2=0.005, epochs=4)

_BITS = 17
_BUCKETS = 1 << _BITS
_MAX_NGRAM_LENGTH = 4
_SPACE = ord(" ")
# A 32-bit prime near the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Each sampled text is augmented with excerpts of these word counts, so the model also handles short texts.
_EXCERPT_WORDS = (1, 3, 8, 20)
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.25, 8, 101)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with mostly zero weights of shape (languages, buckets) and a calibration temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language of each text and its probability."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        strings = _decode_texts(texts)
        probs = margins_to_probabilities(
            (_compute_tf_idf(strings, self.idf).times(self.weights) + self.bias)
            / self.temperature
        )
        has_letter = np.array([any(map(str.isalpha, text)) for text in strings])
        predictions = np.array(self.languages)[probs.argmax(axis=0)]
        return np.where(has_letter, predictions, UNDETERMINED), np.where(
            has_letter, probs.max(axis=0), 0.0
        )


def fit_languages(
    docs: DataFrame,
    max_rows: int = 2_000,
    max_bytes: int = 8 << 20,
    learner: Ftrl = LEARNER,
) -> LanguageModel:
    """Train on the rows of ``docs`` with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies use all such rows. The classifier uses a sample capped at ``max_rows`` texts and
    ``max_bytes`` (see ``sample_labelled_docs``); every fifth text is held out to calibrate the temperature.
    """
    labelled_docs = docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    idf = _compute_idf(select_texts(labelled_docs))
    sample = sample_labelled_docs(
        labelled_docs,
        docs.select("doc_id", F.col("lang").alias("label")),
        max_rows,
        max_bytes,
    )

    def extract_features(chunk: pa.RecordBatch) -> list:
        augmented_texts = [
            variant
            for text in _decode_texts(chunk["text"])
            for variant in _with_excerpts(text)
        ]
        source_rows = chunk.take(
            np.repeat(np.arange(len(chunk)), 1 + len(_EXCERPT_WORDS))
        )
        return [
            source_rows["lot"],
            source_rows["label"],
            *_compute_tf_idf(augmented_texts, idf).to_arrow(),
        ]

    examples = map_chunks(
        spread(sample), extract_features, f"lot double, label string, {FEATURES_SCHEMA}"
    ).toArrow()
    examples = examples.sort_by([("label", "ascending"), ("lot", "ascending")])
    languages, label_ids = np.unique(examples["label"].to_numpy(), return_inverse=True)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"a model holds at most {MAX_LANGUAGES} languages, not {len(languages)}"
        )
    if not len(languages):
        return LanguageModel([], idf, np.zeros((0, _BUCKETS)), np.zeros((0, 1)), 1.0)

    features = SparseRows.from_arrow(examples)
    text_index = (np.arange(len(features)) - np.searchsorted(label_ids, label_ids)) // (
        1 + len(_EXCERPT_WORDS)
    )
    is_holdout = text_index % _CALIBRATION_STRIDE == _CALIBRATION_STRIDE - 1
    targets = label_ids[~is_holdout] == np.arange(len(languages))[:, None]
    weights, bias = learner.fit(
        features.take(np.flatnonzero(~is_holdout)), targets, _BUCKETS
    )
    margins = features.take(np.flatnonzero(is_holdout)).times(weights) + bias
    return LanguageModel(
        languages.tolist(),
        idf,
        weights,
        bias,
        fit_temperature(margins, label_ids[is_holdout]),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, the language of its full text (``lang_pred``) and its probability (``score``).

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is empty.
    Ties go to the language that sorts first.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def predict(chunk: pa.RecordBatch) -> list:
        return [chunk["doc_id"], *model_bc.value.predict(chunk["text"])]

    return map_chunks(
        select_texts(docs),
        predict,
        "doc_id bigint, lang_pred string, score double",
        1 << 17,
    )


def fit_temperature(margins: np.ndarray, labels: np.ndarray) -> float:
    """Return the maximum-likelihood temperature for scaling ``margins`` (Guo et al., 2017), or 1 without data."""
    if not len(labels):
        return 1.0

    def log_likelihood(temperature: float) -> float:
        return np.log(
            margins_to_probabilities(margins / temperature)[
                labels, np.arange(len(labels))
            ]
            + 1e-300
        ).sum()

    return float(max(_TEMPERATURES, key=log_likelihood))


def _compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each bucket."""

    def update_frequencies(frequencies: np.ndarray, chunks: Iterator[pa.Array]) -> None:
        for chunk in chunks:
            frequencies += np.bincount(
                _count_ngrams(_decode_texts(chunk)).coordinates, minlength=_BUCKETS + 1
            )
            frequencies[-1] += len(chunk)

    frequencies = sum_partition_vectors(
        texts, update_frequencies, _BUCKETS + 1, np.int64
    )
    return (1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))).astype(
        np.float32
    )


def _compute_tf_idf(texts: list[str], idf: np.ndarray) -> SparseRows:
    """Compute L2-normalised TF-IDF vectors with log-scaled term frequencies."""
    counts = _count_ngrams(texts)
    tf_idf = (1 + np.log(counts.amounts)) * idf[counts.coordinates]
    norms = np.sqrt(np.add.reduceat(tf_idf**2, counts.bounds[:-1]))
    return SparseRows(
        counts.bounds,
        counts.coordinates,
        tf_idf / np.repeat(norms, np.diff(counts.bounds)),
    )


def _count_ngrams(texts: list[str]) -> SparseRows:
    """Count each text's n-grams per hash bucket. Texts are padded with spaces, so no row is empty."""
    indices, counts = [], []
    for text in texts:
        letters = _build_letter_table()[
            np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
        ]
        letters = letters[
            np.append(True, (letters[1:] != _SPACE) | (letters[:-1] != _SPACE))
        ]
        ngram_hashes = [letters * _HASH_MULTIPLIER]
        for offset in range(1, _MAX_NGRAM_LENGTH):
            ngram_hashes.append(
                (ngram_hashes[-1][:-1] + letters[offset:]) * _HASH_MULTIPLIER
            )
        buckets = np.sort(np.concatenate(ngram_hashes) >> np.uint32(32 - _BITS))
        starts = run_starts(buckets)
        indices.append(buckets[starts])
        counts.append(np.append(starts[1:], len(buckets)) - starts)
    row_offsets = np.cumsum([0, *map(len, indices)])
    return SparseRows(
        row_offsets,
        np.concatenate(indices, dtype=np.intp),
        np.concatenate(counts, dtype=np.float32),
    )


def _with_excerpts(text: str) -> list[str]:
    words = text.split()
    starts = (len(words) * i // len(_EXCERPT_WORDS) for i in range(len(_EXCERPT_WORDS)))
    return [
        text,
        *(
            " ".join(words[start : start + size])
            for start, size in zip(starts, _EXCERPT_WORDS, strict=True)
        ),
    ]


def _decode_texts(texts: pa.Array) -> list[str]:
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


@cache
def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and marks and maps everything else to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    code_points = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else _SPACE
        for char in characters
    )
    return np.fromiter(code_points, np.uint32)
