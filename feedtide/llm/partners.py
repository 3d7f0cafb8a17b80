"""Search all occurrences of a set of seeds for pairs in which a seed extends to a repeated passage.

An edit changes at most three trigrams (Ukkonen, 1992), so the trigrams missing from all earlier occurrences
give a lower bound on the edit distance. This prunes most occurrences of a frequent line without generating pairs.
The rest are filtered bit-parallel against 64 earlier occurrences at a time, until their seeds are matched.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from feedtide.llm.chaining import EDIT_COST
from feedtide.llm.excerpts import BARRIER, WORD_BYTES, Excerpts
from feedtide.llm.seeds import CELL_SIZE
from feedtide.llm.words import GOLDEN_GAMMA, positions, run_starts

_NGRAM_LENGTH = 3
_LANES = 64
# Try each row's earliest sources first, since they often match all of its remaining seeds.
_ROUND_BOUNDS = 0, 2, 8, _LANES
_SEED_BATCH_SIZE = 1 << 18
_ROW_BATCH_SIZE = 256


class SeedExcerpts:
    """Document excerpts around the seeds of a set of cells.

    If bit ``i`` of ``holds`` is set, the row contains seed ``i`` of its ``cell`` at word offset ``base + i``.
    The same bit in ``seeks`` marks it as a query seed, one that still needs a match. In periodic text, a row
    represents ``times`` consecutive repetitions of its seeds. The ``excerpt`` starts at word offset ``from``.
    """

    def __init__(
        self,
        rows: pa.Table,
        seed_words: int,
        min_words: int,
        word_bytes: int = WORD_BYTES,
    ) -> None:
        self._seed_words = seed_words
        self._min_words = min_words
        # An extension ends with EDIT_COST matching words (its edge n-gram); otherwise trimming would raise its score.
        self._edge = min(EDIT_COST, seed_words)
        self._rows = rows = rows.sort_by(
            [(name, "ascending") for name in ("cell", "doc_id", "base")]
        )
        self._cells, self._ids, self._holds, self._seeks, self._times = (
            rows[name].to_numpy()
            for name in ("cell", "doc_id", "holds", "seeks", "times")
        )
        self._periods = np.bitwise_count(self._holds).astype(np.int64)
        self._text = excerpts = Excerpts(rows["excerpt"].to_pylist(), word_bytes)
        self._origins = excerpts.starts - rows["from"].to_numpy()
        self._bases = self._origins + rows["base"].to_numpy()
        self._sizes = excerpts.ends - excerpts.starts + BARRIER
        # A row's sources range from the first row of its cell up to, but excluding, the first row of its document.
        self._first_source = _run_start_indices(self._cells)
        self._sources_end = np.maximum(
            _run_start_indices(self._ids), self._first_source
        )
        self._nowhere = len(excerpts.words)

    def candidates(self) -> pa.Table:
        """Return the rows that may be the query or source of a match, clearing ``seeks`` on source-only rows.

        Hash collisions can only add false positives, so word hashes of any length are safe.
        """
        edge_ids = self._first_places(self._edge)
        indices = np.flatnonzero(np.logical_or(*self._possible(edge_ids)))
        probe_edges, query_rows = self._telling(
            edge_ids, indices, self._owners(indices)
        )
        # For each edge n-gram: the mask of query seeds and the exclusive upper bound on source rows.
        query_masks, source_limits = np.zeros((2, self._nowhere + 1), np.int64)
        np.bitwise_or.at(query_masks, probe_edges, self._seeks[query_rows])
        np.maximum.at(source_limits, probe_edges, self._sources_end[query_rows])
        indices = np.flatnonzero(query_masks[edge_ids])
        hit_edges = edge_ids[indices]
        hit_rows = self._owners(indices)
        query_seeds = np.zeros_like(self._seeks)
        query_seeds[query_rows] = self._seeks[query_rows]
        is_candidate = query_seeds > 0
        is_candidate[
            hit_rows[
                (hit_rows < source_limits[hit_edges])
                & (self._holds[hit_rows] & query_masks[hit_edges] > 0)
            ]
        ] = True
        return (
            self._rows.drop_columns("seeks")
            .append_column("seeks", pa.array(query_seeds))
            .filter(is_candidate)
        )

    def matches(self) -> list[np.ndarray]:
        """Return seed matches as arrays of document ids, source ids and the word offsets in each.

        Their passages cover every query seed that extends to a passage.
        """
        edge_ids = self._first_places(self._edge)
        can_start, can_end = self._possible(edge_ids)
        indices = np.flatnonzero(can_start | can_end)
        row_indices = self._owners(indices)
        low = self._text.ends.copy()
        high = self._text.starts.copy()
        np.minimum.at(low, row_indices, indices)
        np.maximum.at(high, row_indices, indices)
        min_distance = self._min_words - self._edge
        probe_edges, probe_rows = self._telling(edge_ids, indices, row_indices)

        word_ids = self._first_places(1)
        match_indices = np.full(self._nowhere, self._nowhere)
        query_seeds = np.where(low < high, self._seeks, 0)
        word_bits, edge_bits = np.zeros((2, self._nowhere + 1), np.uint64)
        ranks = np.arange(len(query_seeds)) - self._first_source
        source_counts = self._sources_end - self._first_source
        for source_offset in range(0, source_counts.max(), _LANES):
            active = ((query_seeds > 0) & (source_counts > source_offset))[probe_rows]
            probe_edges = probe_edges[active]
            probe_rows = probe_rows[active]
            if not len(probe_rows):
                break
            sources = np.flatnonzero(ranks // _LANES == source_offset // _LANES)
            source_indices = _concat_ranges(
                self._text.starts[sources], self._sizes[sources]
            )
            lane_bits = np.repeat(
                np.uint64(1) << (ranks[sources] - source_offset).view(np.uint64),
                self._sizes[sources],
            )
            for table, keys in ((word_bits, word_ids), (edge_bits, edge_ids)):
                np.bitwise_or.at(table, keys[source_indices], lane_bits)
                table[self._nowhere] = 0
            row_starts = run_starts(probe_rows)
            rows = probe_rows[row_starts]
            source_masks = np.bitwise_or.reduceat(edge_bits[probe_edges], row_starts)
            source_masks &= ~np.uint64(0) >> (
                source_offset + _LANES - source_counts[rows]
            ).clip(0).view(np.uint64)
            rows = rows[source_masks > 0]
            source_masks = source_masks[source_masks > 0]
            for batch_start in range(0, len(rows), _ROW_BATCH_SIZE):
                batch = slice(batch_start, batch_start + _ROW_BATCH_SIZE)
                lengths = (high - low + 2)[rows[batch]]
                query_indices = _concat_ranges(low[rows[batch]], lengths)
                edge_masks = edge_bits[edge_ids[query_indices]]
                source_masks[batch] &= _find_spanning_sources(
                    word_bits[word_ids[query_indices]],
                    edge_masks * can_start[query_indices],
                    edge_masks * can_end[query_indices],
                    lengths,
                    min_distance,
                )
            word_bits[word_ids[source_indices]] = edge_bits[
                edge_ids[source_indices]
            ] = 0
            self._try_sources(
                rows, source_masks, source_offset, query_seeds, match_indices
            )

        indices = np.flatnonzero(match_indices < self._nowhere)
        rows = self._owners(indices)
        sources = self._owners(match_indices[indices])
        doc_positions = indices - self._origins[rows]
        source_positions = match_indices[indices] - self._origins[sources]
        return [self._ids[rows], self._ids[sources], doc_positions, source_positions]

    def _owners(self, indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._text.starts, indices, "right") - 1

    def _telling(
        self, edge_ids: np.ndarray, indices: np.ndarray, row_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the edge n-grams at ``indices`` to probe for, and their rows. A source must contain at least one."""
        # Both ends of a passage cannot fit in a window this short, so a source must contain an edge from outside it.
        min_distance = self._min_words - self._edge
        offsets = (
            indices - ((sum(self._seeking_range()) - min_distance) // 2)[row_indices]
        )
        outside_window = (offsets < 0) | (offsets >= min_distance)
        return edge_ids[indices[outside_window]], row_indices[outside_window]

    def _seeking_range(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the first and last query seed in each row."""
        last_bases = self._bases + (self._times - 1) * self._periods
        return (
            self._bases + _lowest_bit(self._seeks),
            last_bases + np.frexp(self._seeks)[1] - 1,
        )

    def _first_places(self, length: int) -> np.ndarray:
        """Map each position to the first position in its cell that starts the same n-gram of ``length`` words."""
        indices = _concat_ranges(
            self._text.starts, (self._sizes - BARRIER - length + 1).clip(0)
        )
        hashes = np.repeat(self._cells.view(np.uint64), self._sizes)
        for offset in range(length):
            hashes[: len(hashes) - offset] += self._text.words[offset:]
            hashes *= GOLDEN_GAMMA
        # Pack the position into the low bits so that a plain sort lists each n-gram's occurrences in order.
        index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
        sorted_keys = np.sort(hashes[indices] & ~index_mask | indices.view(np.uint64))
        indices = (sorted_keys & index_mask).view(np.int64)
        first_indices = np.full(len(hashes), self._nowhere)
        first_indices[indices] = indices[_run_start_indices(sorted_keys & ~index_mask)]
        return first_indices

    def _possible(self, edge_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the edges that can start and end a passage around a seed, given all sources' n-grams."""
        ngram_length = min(_NGRAM_LENGTH, self._seed_words)
        indices = np.arange(self._nowhere)
        source_limits = np.repeat(
            np.where(self._seeks > 0, self._text.starts[self._sources_end], 0),
            self._sizes,
        )
        first, last = self._seeking_range()
        can_start = (edge_ids < source_limits) & (
            indices <= np.repeat(last, self._sizes)
        )
        can_end = (edge_ids < source_limits) & (
            indices >= np.repeat(first + self._seed_words - self._edge, self._sizes)
        )
        # Upper bound on each prefix score, scaled by the n-gram length. A large penalty prevents crossing row ends.
        gains = np.where(
            self._first_places(ngram_length) < source_limits,
            ngram_length,
            ngram_length - EDIT_COST,
        )
        gains[self._text.ends] = -(1 << 32)
        scores = np.cumsum(gains)
        infinity = 1 << 62
        min_distance = self._min_words - self._edge
        end_scores = np.roll(scores, ngram_length - self._edge) + ngram_length**2
        prefix_min = np.minimum.accumulate(np.where(can_start, scores, infinity))
        suffix_max = np.maximum.accumulate(
            np.where(can_end, end_scores, -infinity)[::-1]
        )[::-1]
        can_start[-min_distance:] = can_end[:min_distance] = False
        can_start[:-min_distance] &= suffix_max[min_distance:] >= scores[:-min_distance]
        can_end[min_distance:] &= (
            end_scores[min_distance:] >= prefix_min[:-min_distance]
        )
        return can_start, can_end

    def _try_sources(
        self,
        rows: np.ndarray,
        source_masks: np.ndarray,
        source_offset: int,
        query_seeds: np.ndarray,
        match_indices: np.ndarray,
    ) -> None:
        """Record the earliest matches among ``source_masks`` in ``match_indices`` and clear them from ``query_seeds``."""
        mask_indices, lanes = _find_set_bits(source_masks)
        ranks = positions(np.bitwise_count(source_masks).astype(np.int64))
        pairs = np.stack(
            [
                rows[mask_indices],
                self._first_source[rows[mask_indices]] + source_offset + lanes,
            ]
        )
        for round_start, round_end in pairwise(_ROUND_BOUNDS):
            round_pairs = pairs[
                :,
                (round_start <= ranks)
                & (ranks < round_end)
                & (query_seeds[pairs[0]] & self._holds[pairs[1]] > 0),
            ]
            batch_ids = (
                np.cumsum(
                    self._times[round_pairs].prod(axis=0)
                    * self._periods[round_pairs[0]]
                    + CELL_SIZE
                )
                // _SEED_BATCH_SIZE
            )
            for start, stop in pairwise(
                [*run_starts(batch_ids).tolist(), len(batch_ids)]
            ):
                batch = round_pairs[:, start:stop]
                self._extend_seeds(
                    batch, query_seeds[batch[0]] & self._holds[batch[1]], match_indices
                )
            searched_rows = round_pairs[0, run_starts(round_pairs[0])]
            mask_indices, seeds = _find_set_bits(query_seeds[searched_rows])
            seed_rows = searched_rows[mask_indices]
            repetitions = self._times[searched_rows[mask_indices]]
            indices = _concat_ranges(
                self._bases[seed_rows] + seeds, repetitions, self._periods[seed_rows]
            )
            unmatched = match_indices.take(indices, mode="clip") == self._nowhere
            query_seeds[searched_rows] = 0
            np.bitwise_or.at(
                query_seeds,
                np.repeat(seed_rows, repetitions)[unmatched],
                np.repeat(1 << seeds, repetitions)[unmatched],
            )

    def _diagonals(
        self, pairs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each alignment diagonal's pair index, periods skipped in both rows, and number of overlapping periods.

        Only rows with identical seeds are guaranteed to keep matching from one period to the next.
        """
        repetitions = self._times[pairs]
        same_seeds = np.equal(*self._holds[pairs])
        diagonal_counts = np.where(
            same_seeds, repetitions.sum(axis=0) - 1, repetitions.prod(axis=0)
        )
        pair_indices = np.repeat(np.arange(len(diagonal_counts)), diagonal_counts)
        diagonal = positions(diagonal_counts)
        repetitions = repetitions[:, pair_indices]
        same_seeds = same_seeds[pair_indices]
        shift = diagonal + 1 - repetitions[0]
        period_offsets = np.where(
            same_seeds,
            np.stack([-shift, shift]).clip(0),
            np.divmod(diagonal, repetitions[1]),
        )
        return (
            pair_indices,
            period_offsets,
            np.where(same_seeds, (repetitions - period_offsets).min(axis=0), 1),
        )

    def _extend_seeds(
        self, pairs: np.ndarray, shared_seeds: np.ndarray, match_indices: np.ndarray
    ) -> None:
        """Extend the ``shared_seeds`` of each row pair. Seeds within the same exact match share one extension."""
        pair_indices, period_offsets, repetitions = self._diagonals(pairs)
        pairs, shared_seeds = pairs[:, pair_indices], shared_seeds[pair_indices]
        bases = self._bases[pairs] + period_offsets * self._periods[pairs]
        pending = shared_seeds & ~(shared_seeds << 1)
        while len(pending):
            seed = _lowest_bit(pending)
            # When several texts share an id, the seed may be present in only one of them.
            starts = np.minimum(bases + seed, self._text.ends[pairs])
            ends = np.minimum(starts + self._seed_words, self._text.ends[pairs])
            left, right = (
                side[0] for side in self._text.extensions(pairs, starts, ends)
            )
            matched = np.flatnonzero(left + self._seed_words + right >= self._min_words)
            matched = matched[
                (ends[:, matched] - starts[:, matched]).min(axis=0) == self._seed_words
            ]
            for offset in range(self._seed_words):
                matched = matched[
                    np.equal(*self._text.words[starts[:, matched] + offset])
                ]
            covered_seeds = (1 << (seed + right + 1)[matched].clip(0, CELL_SIZE)) - (
                1 << (seed - left)[matched].clip(0)
            )
            pair_indices, seeds = _find_set_bits(shared_seeds[matched] & covered_seeds)
            hits = matched[pair_indices]
            indices = _concat_ranges(
                bases[0, hits] + seeds, repetitions[hits], self._periods[pairs[0, hits]]
            )
            hits = np.repeat(hits, repetitions[hits])
            in_range = indices <= starts[0, hits] + right[hits]
            np.minimum.at(
                match_indices,
                indices[in_range],
                (indices + bases[1, hits] - bases[0, hits])[in_range],
            )
            pending &= pending - 1
            pending[matched] &= ~covered_seeds
            active = np.flatnonzero(pending)
            pairs, bases, repetitions, shared_seeds, pending = (
                values[..., active]
                for values in (pairs, bases, repetitions, shared_seeds, pending)
            )


def _find_spanning_sources(
    word_masks: np.ndarray,
    start_masks: np.ndarray,
    end_masks: np.ndarray,
    lengths: np.ndarray,
    min_distance: int,
) -> np.ndarray:
    """Return each segment's mask of sources with a start and end at least ``min_distance`` apart and no barrier between.

    The input masks have one bit for each source that contains the word or edge n-gram at that position.
    Segments have the given ``lengths``, and the last position of each is unused.
    """
    gap_masks = _sliding_reduce(np.bitwise_or, word_masks, BARRIER)
    gap_masks[np.cumsum(lengths) - 1] = 0
    forward = _propagate_bits(start_masks, gap_masks)
    backward = _propagate_bits(end_masks[::-1], gap_masks[::-1])[::-1]
    spanning = forward & _sliding_reduce(np.bitwise_and, gap_masks, min_distance + 1)
    spanning[:-min_distance] &= backward[min_distance:]
    return np.bitwise_or.reduceat(spanning, np.cumsum(lengths) - lengths)


def _sliding_reduce(ufunc: np.ufunc, bits: np.ndarray, width: int) -> np.ndarray:
    """Apply ``ufunc`` over the sliding window of ``width`` elements that starts at each position."""
    bits, current_width = bits.copy(), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        ufunc(bits[:-step], bits[step:], out=bits[:-step])
        current_width += step
    return bits


def _propagate_bits(bits: np.ndarray, propagate_masks: np.ndarray) -> np.ndarray:
    """Propagate each set bit forward through consecutive positions where it is set in ``propagate_masks``."""
    bits = bits.copy()
    propagate_masks = propagate_masks[1:]
    step = 1
    while propagate_masks.any():
        bits[step:] |= bits[:-step] & propagate_masks
        propagate_masks = propagate_masks[step:] & propagate_masks[:-step]
        step = 2 * step
    return bits


def _concat_ranges(
    starts: np.ndarray, lengths: np.ndarray, steps: np.ndarray | None = None
) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts``, ``lengths`` and ``steps`` (1 by default)."""
    offsets = positions(lengths)
    return np.repeat(starts, lengths) + (
        offsets if steps is None else offsets * np.repeat(steps, lengths)
    )


def _run_start_indices(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the start index of its run of equal values."""
    starts = run_starts(values)
    return np.repeat(starts, np.diff(starts, append=len(values)))


def _lowest_bit(masks: np.ndarray) -> np.ndarray:
    return np.bitwise_count((masks & -masks) - 1).astype(np.int64)


def _find_set_bits(masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the mask index and bit position of every set bit."""
    bit_indices = np.flatnonzero(
        np.unpackbits(masks.astype("<u8").view(np.uint8), bitorder="little").view(bool)
    )
    return bit_indices >> 6, bit_indices & 63
