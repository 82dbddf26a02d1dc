"""Weighted k-means on small point sets, used to build mergeable sketches of large datasets."""

import numpy as np

from leafline.functions.geometry import (
    difference_of_squares,
    group_sums,
    squared_distances,
    squared_norms,
)

# A (points, weights) pair.
Sketch = tuple[np.ndarray, np.ndarray]

# Sketch capacity is the larger of _SKETCH_SIZE and _POINTS_PER_CLUSTER * k.
_SKETCH_SIZE, _POINTS_PER_CLUSTER = 128, 4
_SEED_TRIALS = 8


def kmeans_plus_plus(
    sketch: Sketch, n_centres: int, rng: np.random.Generator, n_trials: int = 1
) -> np.ndarray:
    """Sample ``n_centres`` distinct points with k-means++, or all of them if there are fewer.

    Each centre after the first is the lowest-cost of ``n_trials`` sampled candidates.
    """
    points, weights = sketch
    sq_norms = squared_norms(points)
    centre_indices: list[int] = []
    min_sq_dists = np.full(len(points), np.inf)
    scores = weights
    while len(centre_indices) < n_centres and scores.any():
        sampled = rng.choice(
            len(points), n_trials if centre_indices else 1, p=scores / scores.sum()
        )
        dot_products = points[sampled] @ points.T
        sq_dists = difference_of_squares(
            sq_norms[sampled, None] + sq_norms, 2 * dot_products
        )
        trial_sq_dists = np.minimum(min_sq_dists, sq_dists)
        best_trial = (trial_sq_dists @ weights).argmin()
        centre_indices.append(sampled[best_trial])
        min_sq_dists = trial_sq_dists[best_trial]
        scores = weights * min_sq_dists
    return points[centre_indices]


def run_lloyd(sketch: Sketch, centres: np.ndarray, max_steps: int = 50) -> Sketch:
    """Run Lloyd's algorithm until convergence or ``max_steps``. Return the centres and weights."""
    points, weights = sketch
    labels = None
    for _ in range(max_steps):
        nearest = squared_distances(points, centres).argmin(axis=1)
        if np.array_equal(nearest, labels):
            break
        _, labels = np.unique(nearest, return_inverse=True)
        totals = np.bincount(labels, weights)
        centres = (
            group_sums(points * weights[:, None], labels, len(totals)) / totals[:, None]
        )
    return centres, totals


def cost(sketch: Sketch, centres: np.ndarray) -> float:
    """Return the weighted sum of squared distances to the nearest centre (inertia)."""
    points, weights = sketch
    return float(weights @ squared_distances(points, centres).min(axis=1))


def merge_sketches(sketches: list[Sketch], k: int, seed: int) -> Sketch:
    """Merge sketches into one sized for ``k`` clusters, preserving their total weight."""
    size = max(_SKETCH_SIZE, _POINTS_PER_CLUSTER * k)
    points, weights = map(np.concatenate, zip(*sketches))
    initial_centres = kmeans_plus_plus(
        (points, weights), size, np.random.default_rng(seed)
    )
    return run_lloyd((points, weights), initial_centres, max_steps=1)


def init_centres(sketch: Sketch, k: int, n_init: int, seed: int) -> list[np.ndarray]:
    """Cluster a sketch from ``n_init`` random initialisations and return each run's centres."""
    rng = np.random.default_rng([seed, k])
    initialisations = (
        kmeans_plus_plus(sketch, k, rng, _SEED_TRIALS) for _ in range(n_init)
    )
    return [
        run_lloyd(sketch, initial_centres)[0] for initial_centres in initialisations
    ]
