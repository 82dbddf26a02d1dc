"""Distances and group sums over a block of row vectors."""

import numpy as np

# Squared distances this small, relative to the squared norms, are cancellation error.
_CANCELLATION_TOLERANCE = 1e-13
_TIE_TOLERANCE = 1e-9


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", vectors, vectors)


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. Zero rows are unchanged."""
    return vectors / np.maximum(np.sqrt(squared_norms(vectors)), 1e-12)[:, None]


def difference_of_squares(total: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Return ``total - part`` for sums of squares, zeroing results within cancellation error."""
    diff = total - part
    diff[diff <= _CANCELLATION_TOLERANCE * (total + _CANCELLATION_TOLERANCE)] = 0
    return diff


def squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances with shape ``(len(x), len(y))``; 0 for equal vectors."""
    sq_norm_sums = squared_norms(x)[:, None] + squared_norms(y)
    return difference_of_squares(sq_norm_sums, x @ (2 * y).T)


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return pairwise Euclidean distances with shape ``(len(x), len(y))``."""
    sq_dists = squared_distances(x, y)
    return np.sqrt(sq_dists, out=sq_dists)


def find_nearest(dists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and value of each row's minimum, breaking near-ties by lowest index."""
    index = np.argmax(
        dists <= dists.min(axis=1, keepdims=True) + _TIE_TOLERANCE, axis=1
    )
    return index, dists[np.arange(len(index)), index]


def group_sums(rows: np.ndarray, group_ids: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum rows by zero-based group id."""
    return (group_ids == np.arange(n_groups)[:, None]).astype(rows.dtype) @ rows


def silhouette_scores(
    dist_sums: np.ndarray, labels: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute silhouette scores from each point's summed distances to every cluster's members."""
    rows = np.arange(len(labels))
    intra_dist = dist_sums[rows, labels] / np.maximum(sizes[labels] - 1, 1)
    mean_dists = dist_sums / sizes
    mean_dists[rows, labels] = np.inf
    inter_dist = mean_dists.min(axis=1)
    max_dist = np.maximum(intra_dist, inter_dist)
    is_defined = (sizes[labels] > 1) & (max_dist > 0)
    return np.divide(
        inter_dist - intra_dist, max_dist, out=np.zeros(len(labels)), where=is_defined
    )
