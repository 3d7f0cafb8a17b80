"""Find packing patterns that minimize the number of sequences, using column generation (Gilmore and Gomory, 1961).

The input is a histogram of lengths, so the runtime depends on the capacity rather than the corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

Pattern = tuple[int, ...]

_TOLERANCE = 1e-7
_RELATIVE_GAP = 1e-5


def solve_cutting_stock(demand: dict[int, int], capacity: int) -> dict[Pattern, int]:
    """Return how many times to use each pattern to provide at least ``demand[length]`` slots of each length.

    The LP solution is rounded down, which removes less than one copy of each pattern. The few
    remaining items are packed with best-fit decreasing.
    """
    if not demand:
        return {}
    lengths = np.array(sorted(demand, reverse=True))
    demand_counts = np.array([demand[length] for length in lengths])
    patterns, copies = solve_lp_relaxation(lengths, demand_counts, capacity)
    copies = np.floor(np.maximum(copies, 0) + 1e-6).astype(np.int64)
    plan = Counter()
    for column in np.flatnonzero(copies):
        plan[tuple(np.repeat(lengths, patterns[:, column]).tolist())] += int(
            copies[column]
        )
    plan.update(
        _pack_best_fit(
            np.repeat(
                lengths, np.maximum(demand_counts - patterns @ copies, 0)
            ).tolist(),
            capacity,
        )
    )
    return dict(plan)


def solve_lp_relaxation(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns (as columns of counts) and their fractional usage, using the revised simplex method.

    Stops when Farley's bound shows an optimality gap of at most half a sequence, or 0.001% of the total.
    """
    # Perturb the demand slightly to prevent cycling on degenerate pivots. The solution excludes the perturbation.
    basis = _build_greedy_basis(
        lengths,
        demand + 1e-7 * np.random.default_rng(0).uniform(1, 2, len(lengths)),
        capacity,
    )
    lower_bound = lengths @ demand / capacity
    while True:
        dual_prices = basis.inverse.sum(axis=0)
        candidates = find_best_patterns(lengths, dual_prices, capacity)
        values = candidates @ dual_prices
        lower_bound = max(lower_bound, dual_prices @ demand / values.max())
        if (
            basis.copies.sum() - lower_bound <= max(0.5, _RELATIVE_GAP * lower_bound)
            or values.max() <= 1 + _TOLERANCE
        ):
            return basis.patterns, basis.inverse @ demand
        # Pricing costs more than pivoting, so keep adding candidates until only marginal improvements remain.
        entry_threshold = 1 + (values.max() - 1) / 4
        while values.max() > entry_threshold:
            leaving_column = basis.enter(candidates[values.argmax()])
            values -= (values.max() - 1) * (candidates @ basis.inverse[leaving_column])


def find_best_patterns(
    lengths: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each length as a row of counts, using one knapsack table."""
    best_value = np.zeros(capacity + 1)
    item_counts = np.zeros((capacity + 1, len(lengths)))
    price_by_length = np.zeros(capacity + 1)
    index_by_length = np.zeros(capacity + 1, np.int64)
    price_by_length[lengths], index_by_length[lengths] = np.maximum(
        dual_prices, 0
    ), np.arange(len(lengths))
    for size in range(1, capacity + 1):
        candidate_values = best_value[:size] + price_by_length[size:0:-1]
        remainder = int(candidate_values.argmax())
        best_value[size], item_counts[size] = (
            candidate_values[remainder],
            item_counts[remainder],
        )
        item_counts[size, index_by_length[size - remainder]] += (
            price_by_length[size - remainder] > _TOLERANCE
        )
    return item_counts[capacity - lengths] + np.eye(len(lengths))


class _Basis:
    """A simplex basis: one pattern per length and the copies that meet the demand. Starts with single-item patterns."""

    def __init__(self, demand: np.ndarray) -> None:
        self.patterns = np.eye(len(demand), dtype=np.int64)
        self.inverse = np.eye(len(demand))
        self.copies = demand.copy()

    def enter(self, pattern: np.ndarray) -> int:
        """Pivot ``pattern`` into the basis and return the index of the leaving column."""
        nonzero = np.flatnonzero(pattern)
        direction = self.inverse[:, nonzero] @ pattern[nonzero]
        leaving_candidates = np.flatnonzero(direction > _TOLERANCE)
        column = leaving_candidates[
            np.argmin(self.copies[leaving_candidates] / direction[leaving_candidates])
        ]
        pivot_row = self.inverse[column] / direction[column]
        copies = self.copies[column] / direction[column]
        affected_rows = np.flatnonzero(np.abs(direction) > _TOLERANCE**2)
        self.inverse[affected_rows] -= direction[affected_rows, None] * pivot_row
        self.copies -= copies * direction
        self.inverse[column], self.copies[column], self.patterns[:, column] = (
            pivot_row,
            copies,
            pattern,
        )
        return column


def _build_greedy_basis(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> _Basis:
    """Build an initial basis by fractional first-fit decreasing, using each pattern until a length's demand is met."""
    basis = _Basis(demand)
    has_demand = np.ones(len(lengths), bool)
    for _ in lengths:
        pattern = np.zeros(len(lengths))
        free_space = capacity
        while (eligible := has_demand & (lengths <= free_space)).any():
            pattern[eligible.argmax()], free_space = divmod(
                free_space, lengths[eligible.argmax()]
            )
        has_demand[basis.enter(pattern)] = False
    return basis


def _pack_best_fit(descending_lengths: list[int], capacity: int) -> list[Pattern]:
    bins: list[tuple[int, Pattern]] = []
    for length in descending_lengths:
        best_fit_index = bisect_left(bins, (length,))
        free_space, pattern = (
            bins.pop(best_fit_index) if best_fit_index < len(bins) else (capacity, ())
        )
        insort(bins, (free_space - length, (*pattern, length)))
    return [pattern for _, pattern in bins]
