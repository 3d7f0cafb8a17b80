"""Vectorized match extension, equivalent to calling ``chaining.extend`` on each match."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from feedtide.llm.chaining import X_DROP, EDIT_COST, extend
from feedtide.llm.words import run_starts

# No alignment can span this many consecutive unmatched words: its score would drop by more than X_DROP.
BARRIER = X_DROP // (EDIT_COST - 1) + 2
# Number of hash bytes used to distinguish words.
WORD_BYTES = 4
_WORD_BATCH_SIZE = 32
_PAIR_BATCH_SIZE = 2048
# Below this many pairs, extending them one at a time is faster than vectorizing.
_SMALL_BATCH_PAIRS = 12


class Excerpts:
    """Word-hash excerpts concatenated into one ``words`` array, each followed by ``BARRIER`` padding slots."""

    def __init__(self, excerpts: Sequence[bytes], word_bytes: int = WORD_BYTES) -> None:
        lengths = np.array(
            [len(excerpt) // word_bytes for excerpt in excerpts], np.int64
        )
        self.words = np.frombuffer(
            bytes(word_bytes * BARRIER).join([*excerpts, b""]), f"<u{word_bytes}"
        )
        self.ends = np.cumsum(lengths + BARRIER) - BARRIER
        self.starts = self.ends - lengths
        # Append a reversed copy so that left extensions can be computed as right extensions.
        self._both = np.concatenate(
            [self.words, self.words[::-1], np.zeros(_WORD_BATCH_SIZE, np.uint32)]
        )
        self._windows = sliding_window_view(self._both, _WORD_BATCH_SIZE)

    def extensions(
        self, pairs: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> list[np.ndarray]:
        """Return each match's left and right extension as text length, source length and edit count.

        Each argument has one row for the texts and one for their sources. ``pairs`` holds excerpt indices;
        ``starts`` and ``ends`` hold the match boundaries as positions in ``words``.
        """
        positions = np.hstack([2 * len(self.words) - starts, ends])
        remaining = np.hstack([starts - self.starts[pairs], self.ends[pairs] - ends])
        prefix_lengths = self._equal(*positions, remaining.min(axis=0))
        results = np.stack(
            [prefix_lengths, prefix_lengths, np.zeros_like(prefix_lengths)]
        )
        positions = positions + prefix_lengths
        remaining = remaining - prefix_lengths
        pending = np.flatnonzero(
            (remaining.min(axis=0) > 0) & self._meet_again(*positions)
        )
        for batch_start in range(0, len(pending), _PAIR_BATCH_SIZE):
            batch = pending[batch_start : batch_start + _PAIR_BATCH_SIZE]
            extend_batch = (
                self._one_by_one if len(batch) < _SMALL_BATCH_PAIRS else self._abreast
            )
            results[:, batch] += extend_batch(
                *positions[:, batch], *remaining[:, batch]
            )
        return np.hsplit(results, 2)

    def _equal(
        self, text_pos: np.ndarray, source_pos: np.ndarray, max_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the common prefix length at each pair of positions, capped at ``max_lengths``."""
        lengths = np.zeros(len(text_pos), np.int64)
        active = np.flatnonzero(self._both[text_pos] == self._both[source_pos])
        while len(active):
            mismatches = (
                self._windows[text_pos[active] + lengths[active]]
                != self._windows[source_pos[active] + lengths[active]]
            )
            first_mismatch = mismatches.argmax(axis=1)
            all_equal = (first_mismatch == 0) & ~mismatches[:, 0]
            lengths[active] += np.where(all_equal, _WORD_BATCH_SIZE, first_mismatch)
            active = active[all_equal & (lengths[active] < max_lengths[active])]
        return np.minimum(lengths, max_lengths)

    def _meet_again(self, text_pos: np.ndarray, source_pos: np.ndarray) -> np.ndarray:
        """Return whether the text and source share a word within their next ``BARRIER`` words."""
        source_words = np.stack(
            [self._both[offset:][source_pos] for offset in range(BARRIER)]
        )
        has_match = np.zeros(len(text_pos), bool)
        for offset in range(BARRIER):
            has_match |= (source_words == self._both[offset:][text_pos]).any(axis=0)
        return has_match

    def _one_by_one(
        self,
        text_pos: np.ndarray,
        source_pos: np.ndarray,
        text_remaining: np.ndarray,
        source_remaining: np.ndarray,
    ) -> np.ndarray:
        def slice_words(positions: np.ndarray, lengths: np.ndarray) -> list[list[int]]:
            return [
                self._both[start : start + length].tolist()
                for start, length in zip(positions, lengths, strict=True)
            ]

        return np.array(
            list(
                map(
                    extend,
                    slice_words(text_pos, text_remaining),
                    slice_words(source_pos, source_remaining),
                )
            )
        ).T

    def _abreast(
        self,
        text_pos: np.ndarray,
        source_pos: np.ndarray,
        text_remaining: np.ndarray,
        source_remaining: np.ndarray,
    ) -> np.ndarray:
        """Advance the wavefronts of all pairs one edit at a time, preserving diagonal order for tie-breaking."""
        best = np.zeros((3, len(text_pos)), np.int64)
        best_score = np.zeros(len(text_pos), np.int64)
        edits = 0
        pair = np.arange(len(text_pos))
        diagonal = np.zeros_like(pair)
        offset = np.zeros_like(pair)
        limit = np.minimum(text_remaining, source_remaining)
        while len(pair):
            offset += self._equal(
                text_pos[pair] + offset,
                source_pos[pair] + offset + diagonal,
                limit - offset,
            )
            score = offset + np.minimum(diagonal, 0) - EDIT_COST * edits
            running_max = best_score[pair]
            if len(improved := np.flatnonzero(score > running_max)):
                np.maximum.at(best_score, pair[improved], score[improved])
                improved = improved[score[improved] == best_score[pair[improved]]]
                improved = improved[run_starts(pair[improved])]
                best[:, pair[improved]] = (
                    offset[improved],
                    offset[improved] + diagonal[improved],
                    np.full(len(improved), edits),
                )
                running_max = np.maximum.accumulate(
                    np.maximum(score, running_max) + (pair << 32)
                ) - (pair << 32)
            active = np.flatnonzero(score >= running_max - X_DROP)
            edits = edits + 1
            pair, diagonal, offset = _advance_wavefront(
                pair[active], diagonal[active], offset[active], edits
            )
            limit = np.minimum(text_remaining[pair], source_remaining[pair] - diagonal)
            in_bounds = np.flatnonzero(offset <= limit)
            pair = pair[in_bounds]
            diagonal = diagonal[in_bounds]
            offset = offset[in_bounds]
            limit = limit[in_bounds]
        return best


def _advance_wavefront(
    pair: np.ndarray, diagonal: np.ndarray, offset: np.ndarray, edits: int
) -> tuple[np.ndarray, ...]:
    """Return the furthest offset reachable on each diagonal after one substitution, deletion or insertion."""
    width, moves = 2 * edits + 1, np.array([0, -1, 1])
    slot = np.cumsum(np.diff(pair, prepend=pair[:1]) != 0) * width + diagonal + edits
    num_slots = slot.max(initial=0) + 2
    max_offset = np.zeros(num_slots, np.int64)
    first_visit = np.full(num_slots, 3 * len(pair))
    visit_order = 3 * np.arange(len(pair))
    for move_index, move in enumerate(moves):
        np.maximum.at(max_offset, slot + move, offset + (move <= 0))
        np.minimum.at(first_visit, slot + move, visit_order + move_index)
    visit_order = np.sort(first_visit[first_visit < 3 * len(pair)])
    predecessor = visit_order // 3
    move = moves[visit_order - 3 * predecessor]
    return (
        pair[predecessor],
        diagonal[predecessor] + move,
        max_offset[slot[predecessor] + move],
    )
