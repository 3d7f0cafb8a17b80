"""Chain the seed matches between a text and a source, then align the chains into passages.

Chaining follows Abouelhoda and Ohlebusch (2003); X-drop extension follows Zhang et al. (2000).
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

# Penalty for each word a chain skips in either text, as a fraction of a matched word's score.
GAP_COST = 0.05
# Penalty per edit, where an aligned word scores 1. No passage scores below 0, so at least 80% of its words match.
EDIT_COST = 5
# An alignment stops when its score would drop by more than this.
X_DROP = 30


class Anchor(NamedTuple):
    """An exact match of ``length`` words."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length


class Passage(NamedTuple):
    """The word span ``[start, end)``, aligned to a source span with ``edits`` edits."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class MaxFenwickTree:
    """A Fenwick tree for prefix maximum queries."""

    def __init__(self, places: int, min_value: tuple) -> None:
        self._nodes = [min_value] * (places + 1)

    def put(self, index: int, value: tuple) -> None:
        """Update the prefix maxima with ``value`` at the 1-based ``index``."""
        while index < len(self._nodes) and self._nodes[index] < value:
            self._nodes[index] = value
            index += index & -index

    def up_to(self, index: int) -> tuple:
        prefix_max = self._nodes[0]
        while index:
            prefix_max = max(prefix_max, self._nodes[index])
            index -= index & -index
        return prefix_max


def build_anchors(
    runs: Iterable[tuple[int, int, int]], seed_length: int
) -> list[Anchor]:
    """Merge overlapping or adjacent ``(start, source_start, count)`` seed runs on each diagonal into anchors."""
    anchors: list[Anchor] = []
    for diagonal, start, num_seeds in sorted(
        (source_start - start, start, num_seeds)
        for start, source_start, num_seeds in runs
    ):
        end = start + num_seeds - 1 + seed_length
        if (
            anchors
            and (last := anchors[-1]).source_start - last.start == diagonal
            and start <= last.end
        ):
            anchors[-1] = Anchor(
                last.start, last.source_start, max(end, last.end) - last.start
            )
        else:
            anchors.append(Anchor(start, start + diagonal, end - start))
    return sorted(anchors)


def score_chains(anchors: Sequence[Anchor]) -> list[tuple[float, int]]:
    """Return the score and predecessor index (or -1) of the best chain ending at each of the sorted anchors.

    A sweep over the text inserts each completed anchor into a Fenwick tree keyed by its source end position.
    Because the gap cost is linear, a prefix maximum query finds the best predecessor.
    """
    source_ends = sorted({anchor.source_end for anchor in anchors})
    pending_anchors = sorted(
        ((anchor.end, index) for index, anchor in enumerate(anchors)), reverse=True
    )
    tree = MaxFenwickTree(len(source_ends), (0.0, -1))
    scores = []
    for anchor in anchors:
        while pending_anchors[-1][0] <= anchor.start:
            end, index = pending_anchors.pop()
            source_end = anchors[index].source_end
            priority = scores[index][0] + GAP_COST * (end + source_end)
            tree.put(bisect_right(source_ends, source_end), (priority, index))
        priority, predecessor = tree.up_to(
            bisect_right(source_ends, anchor.source_start)
        )
        gain = priority - GAP_COST * (anchor.start + anchor.source_start)
        scores.append(
            (anchor.length + gain, predecessor) if gain > 0 else (anchor.length, -1)
        )
    return scores


def chains(anchors: Sequence[Anchor], max_gap: int) -> Iterator[list[Anchor]]:
    """Yield chains best first, ending each at a gap of over ``max_gap`` words or at words a better chain covers.

    Each word therefore belongs to at most one anchor of one chain, even if periodic text matches many times.
    """
    scores = score_chains(anchors)
    covered = bytearray(max(anchor.end for anchor in anchors))
    for index in sorted(range(len(anchors)), key=scores.__getitem__, reverse=True):
        chain: list[Anchor] = []
        while index >= 0 and not any(
            covered[(anchor := anchors[index]).start : anchor.end]
        ):
            if (
                chain
                and max(
                    chain[-1].start - anchor.end,
                    chain[-1].source_start - anchor.source_end,
                )
                > max_gap
            ):
                break
            chain.append(anchor)
            covered[anchor.start : anchor.end] = b"\1" * anchor.length
            index = scores[index][1]
        if chain:
            yield chain[::-1]


def align(
    chain: Iterable[Anchor], words: Sequence[int], source: Sequence[int]
) -> list[Passage]:
    """Align a chain's gaps and split it where they need too many edits. The passages are not yet extended."""
    passages: list[Passage] = []
    for anchor in chain:
        if (
            words[anchor.start : anchor.end]
            != source[anchor.source_start : anchor.source_end]
        ):
            continue
        if passages:
            last = passages[-1]
            edits = edit_distance(
                words[last.end : anchor.start],
                source[last.source_end : anchor.source_start],
            )
            score_drop = EDIT_COST * edits - (anchor.start - last.end)
            if (
                score_drop <= X_DROP
                and EDIT_COST * (last.edits + edits) <= anchor.end - last.start
            ):
                passages[-1] = Passage(
                    last.start,
                    anchor.end,
                    last.source_start,
                    anchor.source_end,
                    last.edits + edits,
                )
                continue
        passages.append(
            Passage(anchor.start, anchor.end, anchor.source_start, anchor.source_end, 0)
        )
    return passages


def edit_distance(words: Sequence[int], source: Sequence[int]) -> int:
    """Return the Levenshtein distance between two sequences, using Myers's bit-vector algorithm (1999)."""
    if words == source:
        return 0
    position_masks: dict[int, int] = {}
    for position, word in enumerate(words):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(words)) - 1
    vert_pos, vert_neg = full_mask, 0
    for word in source:
        match_or_neg = position_masks.get(word, 0) | vert_neg
        diag_zero = (((match_or_neg & vert_pos) + vert_pos) ^ vert_pos) | match_or_neg
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return len(source) + vert_pos.bit_count() - vert_neg.bit_count()


def extend(words: list[int], source: list[int]) -> tuple[int, int, int]:
    """Return the text length, source length and edit count of the best-scoring prefix alignment."""
    best, best_score, edits = (0, 0, 0), 0, 0
    # The furthest text offset reachable on each diagonal with the current number of edits.
    wavefront = {0: 0}
    while wavefront:
        next_wavefront: dict[int, int] = {}
        for diagonal, offset in wavefront.items():
            limit = min(len(words), len(source) - diagonal)
            while offset < limit and words[offset] == source[offset + diagonal]:
                offset += 1
            score = offset + min(diagonal, 0) - EDIT_COST * edits
            if offset > limit or score < best_score - X_DROP:
                continue
            if score > best_score:
                best = (offset, offset + diagonal, edits)
                best_score = score
            for next_diagonal, next_offset in (
                (diagonal, offset + 1),
                (diagonal - 1, offset + 1),
                (diagonal + 1, offset),
            ):
                next_wavefront[next_diagonal] = max(
                    next_wavefront.get(next_diagonal, 0), next_offset
                )
        wavefront, edits = next_wavefront, edits + 1
    return best
