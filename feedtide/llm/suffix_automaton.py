"""A word-level generalised suffix automaton for matching documents against test items."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd

from feedtide.llm.words import Words, positions

_LANE_WORDS = 256


class SuffixAutomaton:
    """Recognises every contiguous word sequence in any item and tracks which states represent a *window*.

    A window is ``window`` consecutive words of an item, or the entire item if it is shorter.
    ``holders`` maps each window state to the indices of the items containing that window.
    """

    def __init__(self, items: Words, window: int) -> None:
        symbols, vocabulary = pd.factorize(items.hashes)
        sequences = [
            symbols[start:end].tolist() for start, end in pairwise(items.bounds)
        ]
        transitions, suffix_link, max_length = _build_automaton(sequences)
        states_by_length = sorted(
            range(1, len(suffix_link)), key=max_length.__getitem__
        )

        # Map each state to the state representing its last ``window`` words.
        window_state = list(range(len(suffix_link)))
        for state in states_by_length:
            if max_length[suffix_link[state]] >= window:
                window_state[state] = window_state[suffix_link[state]]
        items_by_state = defaultdict(set)
        for item_idx, sequence in enumerate(sequences):
            state = 0
            for prefix_length, symbol in enumerate(sequence, 1):
                state = transitions[state][symbol]
                if prefix_length >= min(window, len(sequence)):
                    items_by_state[window_state[state]].add(item_idx)
        nearest_match = [0] * len(suffix_link)
        for state in states_by_length:
            nearest_match[state] = (
                state if state in items_by_state else nearest_match[suffix_link[state]]
            )

        self.holders = {
            state: tuple(item_indices) for state, item_indices in items_by_state.items()
        }
        self._window = window
        self._shortest = int(items.counts[items.counts > 0].min(initial=window))
        self._vocabulary = pd.Index(vocabulary)
        self._moves = pd.Index(
            [
                state << 32 | symbol
                for state, edges in enumerate(transitions)
                for symbol in edges
            ],
            np.int64,
        )
        self._targets = np.array(
            [target for edges in transitions for target in edges.values()], np.int32
        )
        self._link, self._length, self._nearest = (
            np.array(column, np.int32)
            for column in (suffix_link, max_length, nearest_match)
        )

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first word index, last word index and state of every window match."""
        states, match_lengths = self._stream(words)
        last_idx = np.flatnonzero(self._nearest[states])
        state = self._nearest[states[last_idx]]
        matches = [np.empty((3, 0), np.int64)]
        # Short items can be suffixes of each other, so follow the suffix links to find every match.
        while len(last_idx):
            window_length = np.minimum(self._length[state], self._window)
            matches.append(
                np.stack([last_idx + 1 - window_length, last_idx, state])[
                    :, window_length <= match_lengths[last_idx]
                ]
            )
            state = self._nearest[self._link[state]]
            last_idx = last_idx[state > 0]
            state = state[state > 0]
        return tuple(np.concatenate(matches, axis=1))

    def _stream(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and longest match length after each word. All lanes advance in lockstep."""
        symbols = self._vocabulary.get_indexer(words.hashes)
        states, match_lengths = np.zeros((2, len(words)), np.int32)
        cursor, end = self._lanes(symbols >= 0, words.owners)
        state, length = np.zeros((2, len(cursor)), np.int64)
        while len(cursor):
            pending = np.arange(len(cursor))
            while len(pending):
                transition_idx = self._moves.get_indexer(
                    state[pending] << 32 | symbols[cursor[pending]]
                )
                state[pending] = np.where(
                    transition_idx >= 0,
                    self._targets[transition_idx],
                    self._link[state[pending]],
                )
                pending = pending[transition_idx < 0]
                length[pending] = self._length[state[pending]]
            states[cursor], match_lengths[cursor] = state, length + 1
            is_active = cursor + 1 < end
            cursor = cursor[is_active] + 1
            end = end[is_active]
            state = state[is_active]
            length = length[is_active] + 1
        return states, match_lengths

    def _lanes(
        self, in_vocabulary: np.ndarray, doc_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the segments (lanes) to scan in parallel.

        An out-of-vocabulary word resets the automaton, so only runs of in-vocabulary words are scanned.
        Long runs are split into lanes that overlap by ``window - 1`` words. The earlier lane reaches the
        overlap last, so its results, which have enough left context, overwrite those of the later lane.
        """
        continues_run = (
            in_vocabulary[1:] & in_vocabulary[:-1] & (doc_idx[1:] == doc_idx[:-1])
        )
        start = np.flatnonzero(in_vocabulary & ~np.append(False, continues_run))
        end = np.flatnonzero(in_vocabulary & ~np.append(continues_run, False)) + 1
        lane_counts = np.where(
            end - start >= self._shortest, -((start - end) // _LANE_WORDS), 0
        )
        lane_starts = np.repeat(start, lane_counts) + _LANE_WORDS * positions(
            lane_counts
        )
        return lane_starts, np.minimum(
            lane_starts + _LANE_WORDS + self._window - 1, np.repeat(end, lane_counts)
        )


def _build_automaton(
    sequences: Sequence[list[int]],
) -> tuple[list[dict[int, int]], list[int], list[int]]:
    """Return each state's transitions, suffix link and longest string length.

    Uses the online construction of Blumer et al. (1985).
    """
    transitions: list[dict[int, int]] = [{}]
    suffix_link, max_length = [-1], [0]

    def add_state(edges: dict[int, int], link: int, length: int) -> int:
        transitions.append(edges)
        suffix_link.append(link)
        max_length.append(length)
        return len(suffix_link) - 1

    def get_or_clone_successor(state: int, symbol: int) -> int:
        """Return the state whose longest string is that of ``state`` plus ``symbol``, cloning one if needed."""
        target = transitions[state][symbol]
        if max_length[target] == max_length[state] + 1:
            return target
        suffix_link[target] = clone = add_state(
            dict(transitions[target]), suffix_link[target], max_length[state] + 1
        )
        while state >= 0 and transitions[state].get(symbol) == target:
            transitions[state][symbol] = clone
            state = suffix_link[state]
        return clone

    for sequence in sequences:
        last = 0
        for symbol in sequence:
            if symbol in transitions[last]:
                last = get_or_clone_successor(last, symbol)
                continue
            state, last = last, add_state({}, 0, max_length[last] + 1)
            while state >= 0 and symbol not in transitions[state]:
                transitions[state][symbol] = last
                state = suffix_link[state]
            if state >= 0:
                suffix_link[last] = get_or_clone_successor(state, symbol)
    return transitions, suffix_link, max_length
