"""Vectorized tokenization and word hashing, and removal of word spans from text."""

from __future__ import annotations

import re
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Word separators, written as regex character classes without the brackets. Both are ASCII only.
WHITESPACE = r"\x20\x09-\x0D"
NOT_ALPHANUMERIC = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_BYTE_MASKS = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


class Words:
    """A tokenized batch of texts. Text ``i`` spans word indices ``bounds[i]`` to ``bounds[i + 1]``, end exclusive."""

    def __init__(
        self, texts: pa.Array, separators: str, lower_ascii: bool = True
    ) -> None:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        # Pad with trailing spaces so an 8-byte read from the start of any word stays in bounds.
        joined = b" ".join([b"", *encoded, b" " * 8])
        self._data = joined.lower() if lower_ascii else joined
        self._inside = np.frombuffer(
            self._data.translate(_build_word_byte_table(separators)), bool
        )
        edges = np.flatnonzero(self._inside[1:] != self._inside[:-1]) + 1
        self._starts = edges[::2]
        self._lengths = edges[1::2] - edges[::2]
        self.bounds = np.searchsorted(
            self._starts, np.cumsum([0, *(len(text) + 1 for text in encoded)])
        )
        self.counts = np.diff(self.bounds)

    @classmethod
    def normalised(cls, texts: pa.Array) -> Words:
        """Tokenize texts into lowercase runs of Unicode letters, marks and digits."""
        cleaned = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
        )
        return cls(cleaned, NOT_ALPHANUMERIC)

    def __len__(self) -> int:
        return len(self._starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the source text for each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        blocks = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=1)

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix(
                (blocks[starts] & _BYTE_MASKS[np.minimum(remaining, 8)])
                + remaining.view(np.uint64) * GOLDEN_GAMMA
            )

        hashes = hash_blocks(self._starts, self._lengths)
        long_word_idx = np.flatnonzero(self._lengths > 8)
        extra_block_counts = (self._lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, extra_block_counts)
        offsets = 8 * (positions(extra_block_counts) + 1)
        np.add.at(
            hashes,
            word_idx,
            hash_blocks(
                self._starts[word_idx] + offsets, self._lengths[word_idx] - offsets
            ),
        )
        return hashes

    def grams(self, offsets: tuple[int, ...] | range) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each n-gram defined by ``offsets`` that lies within one text."""
        hashes = hash_ngrams(self.hashes, offsets)
        start_idx = np.flatnonzero(
            self.owners[: len(hashes)] == self.owners[offsets[-1] :]
        )
        return start_idx, hashes[start_idx]

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        offsets = np.concatenate([[0], np.cumsum(self._lengths)])
        data = np.frombuffer(self._data, np.uint8)[self._inside]
        return pa.LargeStringArray.from_buffers(
            len(self), pa.py_buffer(offsets), pa.py_buffer(data)
        )


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _HASH_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _HASH_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def hash_ngrams(hashes: np.ndarray, offsets: tuple[int, ...] | range) -> np.ndarray:
    """Hash the n-gram defined by ``offsets`` at every start index where it fits."""
    num_ngrams = max(len(hashes) - offsets[-1], 0)
    combined = np.full(num_ngrams, offsets[-1], np.uint64)
    for offset in offsets:
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + num_ngrams]
    return mix(combined)


def positions(counts: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``arange(n)`` for each ``n`` in ``counts``."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Sorting is much faster than the hashing in ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def remove_spans(df: DataFrame, spans: Column, separators: str) -> DataFrame:
    """Unpack the documents in the ``row`` struct, removing words whose index is in any ``[start, end)`` span.

    Separators after a removed word are also removed. If present, ``n_chars`` is recomputed for modified texts.
    """

    def is_outside_spans(_: Column, word_idx: Column) -> Column:
        return ~F.exists(
            spans, lambda span: (span["start"] <= word_idx) & (word_idx < span["end"])
        )

    leading_separators = F.regexp_extract("row.text", f"^[{separators}]*", 0)
    words = F.regexp_extract_all(
        "row.text", F.lit(f"[^{separators}]+[{separators}]*"), 0
    )
    text = F.concat(
        leading_separators, F.array_join(F.filter(words, is_outside_spans), "")
    )
    updated_row = F.col("row").withField("text", text)
    row_schema = df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        updated_row = updated_row.withField(
            "n_chars", F.length(text).cast(row_schema["n_chars"].dataType)
        )
    return df.select(
        F.inline(
            F.array(F.when(F.size(spans) > 0, updated_row).otherwise(F.col("row")))
        )
    )


@cache
def _build_word_byte_table(separators: str) -> bytes:
    """Build a translation table that maps word bytes to 1 and separator bytes to 0."""
    return bytes(not re.match(f"[{separators}]", chr(byte)) for byte in range(256))
