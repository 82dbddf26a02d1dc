"""Vantage-point trees over 64-bit fingerprints, using Hamming distance.

A node splits points by their distance d to a vantage point. By the triangle inequality, two points
within ``radius`` of each other differ by at most ``radius`` in d. The inner branch takes
``d <= limit + radius`` and the outer branch ``d > limit``, so every such pair shares at least one
branch and no cross-branch comparisons are needed.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_BITS = 64
_LEAF_SIZE = 256
_N_VANTAGE_CANDIDATES = 8
_SPLIT_SAMPLE_SIZE = 512
# Maximum fraction of comparisons remaining after a split. A tight cluster has no qualifying split.
_MAX_SPLIT_COST_RATIO = 0.9
_DISTANCE_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class ShardTree:
    """The upper levels of a vantage-point tree, with one shard per leaf.

    Node i has children ``inner[i]`` and ``inner[i] + 1``, or is a leaf if ``inner[i]`` is negative.
    """

    vantage: np.ndarray
    limit: np.ndarray
    inner: np.ndarray
    radius: int

    @classmethod
    def fit(cls, sample: np.ndarray, radius: int, max_leaf_size: float) -> "ShardTree":
        """Split a sample until each leaf has at most ``max_leaf_size`` points or cannot be split."""
        rng = np.random.default_rng(0)
        nodes, queue = [], deque([sample])
        while queue:
            points = queue.popleft()
            split = (
                _find_best_split(points, radius, rng)
                if len(points) > max_leaf_size
                else None
            )
            if split is None:
                nodes.append((0, 0, -1))
            else:
                nodes.append((*split, len(nodes) + len(queue) + 1))
                queue.extend(
                    points[mask] for mask in _split_masks(points, *split, radius)
                )
        vantage, limit, inner = zip(*nodes, strict=True)
        return cls(
            np.array(vantage, np.uint64), np.array(limit), np.array(inner), radius
        )

    def route(self, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (point indices, shard ids). A point near a boundary is routed to multiple shards."""
        indices = np.arange(len(points))
        nodes = np.zeros(len(points), int)
        while len(indices):
            is_leaf = self.inner[nodes] < 0
            yield indices[is_leaf], nodes[is_leaf]
            indices = indices[~is_leaf]
            nodes = nodes[~is_leaf]
            is_inner, is_outer = _split_masks(
                points[indices], self.vantage[nodes], self.limit[nodes], self.radius
            )
            indices = np.concatenate([indices[is_inner], indices[is_outer]])
            nodes = np.concatenate(
                [self.inner[nodes[is_inner]], self.inner[nodes[is_outer]] + 1]
            )


def find_pairs_within_radius(
    points: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all pairs within ``radius`` in bounded batches. May yield duplicates."""
    rng = np.random.default_rng(0)
    stack = [np.arange(len(points))]
    while stack:
        indices = stack.pop()
        node_points = points[indices]
        split = (
            _find_best_split(node_points, radius, rng)
            if len(indices) > _LEAF_SIZE
            else None
        )
        if split is not None:
            stack += [
                indices[mask] for mask in _split_masks(node_points, *split, radius)
            ]
            continue
        batch_size = 1 + _DISTANCE_BATCH_SIZE // (1 + len(indices))
        for start in range(0, len(indices), batch_size):
            distances = np.bitwise_count(
                node_points[start : start + batch_size, None] ^ node_points[start:]
            )
            left, right = np.nonzero(distances <= radius)
            yield indices[start + left[left < right]], indices[
                start + right[left < right]
            ]


def _split_masks(
    points: np.ndarray, vantage: np.ndarray, limit: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    distances = np.bitwise_count(points ^ vantage)
    return distances <= limit + radius, distances > limit


def _find_best_split(
    points: np.ndarray, radius: int, rng: np.random.Generator
) -> tuple[np.uint64, int] | None:
    """Return the (vantage point, limit) that minimises comparisons, or None if it saves too few."""
    sample = points[rng.integers(len(points), size=_SPLIT_SAMPLE_SIZE)]
    distances = np.bitwise_count(sample[:_N_VANTAGE_CANDIDATES, None] ^ sample)
    counts = np.array(
        [np.bincount(row, minlength=_BITS + 1 + radius) for row in distances]
    )
    cdf = counts.cumsum(axis=1) / len(sample)
    cost = cdf[:, radius:] ** 2 + (1 - cdf[:, : _BITS + 1]) ** 2
    vantage, limit = np.unravel_index(cost.argmin(), cost.shape)
    return (
        (sample[vantage], int(limit))
        if cost[vantage, limit] <= _MAX_SPLIT_COST_RATIO
        else None
    )
