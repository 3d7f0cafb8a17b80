"""An R-tree of count vectors for set similarity search within a single task (Zhang et al., 2018).

Tokens are hashed into buckets, and each set is represented by its vector of bucket counts. The overlap of two
sets is at most the sum of their element-wise minima. The upper corner of a node's bounding box bounds that sum
for every point in the subtree, so a search prunes the node as soon as the bound is below the threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

_LEAF_SIZE = 8
_MIN_GROUPS = 64
_MAX_COUNT = 255


class _Node(NamedTuple):
    """A bounding box of ``points``: their maximum counts, maximum count lost to clipping, and set size range."""

    points: np.ndarray
    upper: np.ndarray
    clipped: int
    smallest: int
    largest: int
    children: tuple[_Node, ...]


def meets_jaccard_threshold(
    overlap: np.ndarray | int, size_sum: np.ndarray | int, threshold_percent: int
) -> np.ndarray | bool:
    """Return whether sets with this ``overlap`` and ``size_sum`` reach ``threshold_percent`` Jaccard similarity."""
    return (overlap > 0) & (100 * overlap >= threshold_percent * (size_sum - overlap))


def verify_similarity(
    left: np.ndarray, right: np.ndarray, threshold_percent: int
) -> bool:
    """Return whether the exact Jaccard similarity of two sorted sets meets the threshold."""
    overlap = np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )
    return meets_jaccard_threshold(overlap, len(left) + len(right), threshold_percent)


def build_count_vector(tokens: np.ndarray, num_buckets: int) -> np.ndarray:
    """Count 64-bit token hashes per bucket, one byte per count, rounding ``num_buckets`` up to a power of two.

    Each bucket should hold only a few tokens; otherwise unrelated sets have nearly identical counts.
    """
    num_buckets = 1 << (max(num_buckets, _MIN_GROUPS) - 1).bit_length()
    counts = np.bincount(
        (tokens & np.uint64(num_buckets - 1)).view(np.int64), minlength=num_buckets
    )
    return np.minimum(counts, _MAX_COUNT).astype(np.uint8)


class CountTree:
    """An index of count ``vectors`` for sets of the given ``sizes``. Vectors are folded to the shortest length."""

    def __init__(
        self,
        vectors: Sequence[np.ndarray],
        sizes: Sequence[int],
        threshold_percent: int,
    ) -> None:
        num_buckets = min(map(len, vectors))
        folded = (
            np.minimum(vector.reshape(-1, num_buckets).sum(axis=0), _MAX_COUNT)
            for vector in vectors
        )
        self._counts = np.stack([vector.astype(np.uint8) for vector in folded])
        self._sizes = np.asarray(sizes)
        self._percent = threshold_percent
        self._clipped = self._sizes - self._counts.sum(axis=1, dtype=np.int64)
        self._root = self._build(np.arange(len(vectors)))

    def connect(
        self, labels: np.ndarray, verify: Callable[[int, int], bool] | None = None
    ) -> np.ndarray:
        """Merge the clusters of each pair that passes the overlap bound and ``verify``, keeping the lower label.

        Pairs already in the same cluster are skipped, so near-duplicates cost one check each, not one per pair.
        """
        labels = labels.copy()
        for point, candidates in self._search(
            self._root, np.arange(len(labels)), labels
        ):
            for candidate in candidates.tolist():
                if labels[candidate] != labels[point] and (
                    verify is None or verify(point, candidate)
                ):
                    min_label, max_label = sorted(labels[[point, candidate]])
                    labels[labels == max_label] = min_label
        return labels

    def _build(self, points: np.ndarray) -> _Node:
        """Bulk-load top-down: split by size while size alone can prune pairs, then by the highest-variance bucket."""
        counts = self._counts[points]
        sizes = self._sizes[points]
        children = ()
        if len(points) > _LEAF_SIZE:
            has_similar_sizes = meets_jaccard_threshold(
                sizes.min(), sizes.min() + sizes.max(), self._percent
            )
            split_key = (
                counts[:, counts.var(axis=0, dtype=np.float32).argmax()]
                if has_similar_sizes
                else sizes
            )
            children = tuple(
                map(
                    self._build,
                    np.array_split(points[np.argsort(split_key, kind="stable")], 2),
                )
            )
        return _Node(
            points,
            counts.max(axis=0),
            self._clipped[points].max(),
            sizes.min(),
            sizes.max(),
            children,
        )

    def _search(
        self, node: _Node, queries: np.ndarray, labels: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each point under ``node`` with the higher-indexed ``queries`` in other clusters that pass its bound."""
        node_labels = labels[node.points]
        if (node_labels == node_labels[0]).all():
            queries = queries[labels[queries] != node_labels[0]]
        queries = self._passing(
            queries, node.upper, node.clipped, node.smallest, node.largest
        )
        if not len(queries):
            return
        for child in node.children:
            yield from self._search(child, queries, labels)
        for point in [] if node.children else node.points.tolist():
            candidates = queries[(queries > point) & (labels[queries] != labels[point])]
            size = self._sizes[point]
            yield point, self._passing(
                candidates, self._counts[point], self._clipped[point], size, size
            )

    def _passing(
        self,
        queries: np.ndarray,
        upper: np.ndarray,
        clipped: int,
        min_size: int,
        max_size: int,
    ) -> np.ndarray:
        """Return the queries that may be similar to a set in the bounding box."""
        overlap = np.minimum(
            np.minimum(self._counts[queries], upper).sum(axis=1, dtype=np.int64)
            + clipped,
            max_size,
        )
        return queries[
            meets_jaccard_threshold(
                overlap,
                self._sizes[queries] + np.maximum(overlap, min_size),
                self._percent,
            )
        ]
