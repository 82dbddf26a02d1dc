"""K-means in which all random initialisations and cluster counts share every pass over the data.

Spark ML fits one initialisation at a time, so ten runs cost ten times the passes. Here the first
pass reduces all points to a small weighted sketch, which is used to warm-start every run. Each
further pass performs one Lloyd iteration for all active runs, until they all converge.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import TypeVar

import numpy as np
from pyspark.sql import DataFrame

from leafline.domain import SEED
from leafline.functions.centres import Sketch, merge_sketches, init_centres
from leafline.functions.geometry import group_sums, squared_distances, squared_norms
from leafline.operators.points import Points

T = TypeVar("T")

N_STARTS = 10

MAX_ITERATIONS = 300


@dataclass(frozen=True)
class Clustering:
    """An assignment of points to the nearest of ``centres``, with cluster sizes and means.

    ``converged`` is false if the pass limit was reached before every run converged.
    """

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    within_ss: float
    converged: bool = True

    @property
    def gain(self) -> float:
        """The reduction in the sum of squares from moving the centres to the cluster means."""
        if not self.sizes.all():
            return np.inf
        return float(self.sizes @ squared_norms(self.means - self.centres))

    def assign(self, points: Points) -> DataFrame:
        """Add each point's ``cluster_id`` and its ``distance`` to that cluster's mean."""
        centres, means = self.centres, self.means

        def assign_clusters(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            labels = squared_distances(vectors, centres).argmin(axis=1)
            return labels, np.sqrt(squared_norms(vectors - means[labels]))

        return points.with_columns("cluster_id int, distance double", assign_clusters)


def apply_to_sketch(
    points: Points, k: int, seed: int, finish: Callable[[Sketch], T]
) -> T | None:
    """Apply ``finish`` to a sketch sized for ``k`` clusters; return None if there are no points.

    This takes one pass over all points, and ``finish`` runs in the final task.
    """
    return points.aggregate(
        lambda vectors: merge_sketches([(vectors, np.ones(len(vectors)))], k, seed),
        lambda left, right: merge_sketches([left, right], k, seed),
        finish=finish,
    )


def fit_kmeans(
    points: Points,
    k: int,
    n_starts: int = N_STARTS,
    seed: int = SEED,
    max_passes: int = MAX_ITERATIONS,
) -> Clustering:
    """Return the best of several runs. With fewer than ``k`` distinct points, each is a cluster."""
    initial_centres = apply_to_sketch(
        points, k, seed, lambda sketch: init_centres(sketch, k, n_starts, seed)
    )
    if initial_centres is None:
        return Clustering(np.empty((0, 0)), np.empty(0, int), np.empty((0, 0)), 0.0)
    return _fit_best_clusterings(points, {k: initial_centres}, 1e-4, max_passes)[k]


def sweep_cluster_counts(
    points: Points,
    cluster_counts: Sequence[int],
    n_starts: int = N_STARTS,
    seed: int = SEED,
    max_passes: int = MAX_ITERATIONS,
) -> dict[int, Clustering]:
    """Return the best clustering for each cluster count below the number of distinct points."""

    def init_all_centres(sketch: Sketch) -> dict[int, list[np.ndarray]]:
        valid_counts = (k for k in cluster_counts if k < len(sketch[0]))
        return {k: init_centres(sketch, k, n_starts, seed) for k in valid_counts}

    centres_by_k = apply_to_sketch(points, max(cluster_counts), seed, init_all_centres)
    return _fit_best_clusterings(points, centres_by_k or {}, 1e-3, max_passes)


def _fit_best_clusterings(
    points: Points,
    centres_by_k: dict[int, list[np.ndarray]],
    tolerance: float,
    max_passes: int,
) -> dict[int, Clustering]:
    """Iterate each run until its relative gain is within ``tolerance``; return the best per k."""
    active_runs = [
        (k, centres)
        for k, centre_sets in centres_by_k.items()
        for centres in centre_sets
    ]
    best: dict[int, Clustering] = {}
    for _ in range(max_passes):
        if not active_runs:
            break
        cluster_counts, centre_sets = zip(*active_runs)
        results = list(zip(cluster_counts, _lloyd_step(points, centre_sets)))
        for k, clustering in results:
            if k not in best or clustering.within_ss <= best[k].within_ss:
                best[k] = clustering
        active_runs = [
            (k, clustering.means)
            for k, clustering in results
            if clustering.gain > tolerance * clustering.within_ss > 0
        ]
    for k in dict(active_runs):
        logging.getLogger(__name__).warning(
            "%d clusters still move after %d passes", k, max_passes
        )
        best[k] = replace(best[k], converged=False)
    return best


def _lloyd_step(points: Points, centre_sets: Sequence[np.ndarray]) -> list[Clustering]:
    """Run one Lloyd iteration for every set of centres in a single pass."""
    all_centres = np.concatenate(centre_sets)
    split_indices = np.cumsum([len(centres) for centres in centre_sets])[:-1]

    def compute_stats(vectors: np.ndarray, sq_dists: np.ndarray) -> tuple:
        labels = sq_dists.argmin(axis=1)
        min_sq_dists = sq_dists.min(axis=1)
        k = sq_dists.shape[1]
        # Copy the row: a view would keep its whole block in memory until the task ends.
        farthest = min_sq_dists.max(), vectors[min_sq_dists.argmax()].copy()
        sizes = np.bincount(labels, minlength=k)
        return sizes, group_sums(vectors, labels, k), min_sq_dists.sum(), farthest

    def summarise(vectors: np.ndarray) -> list[tuple]:
        sq_dists_by_run = np.split(
            squared_distances(vectors, all_centres), split_indices, axis=1
        )
        return [compute_stats(vectors, sq_dists) for sq_dists in sq_dists_by_run]

    def merge_stats(left: tuple, right: tuple) -> tuple:
        *totals, candidates = zip(left, right)
        return *map(sum, totals), max(candidates, key=lambda farthest: farthest[0])

    run_stats = points.aggregate(
        summarise, lambda left, right: list(map(merge_stats, left, right))
    )
    clusterings = []
    for centres, (sizes, sums, cost, (_, farthest)) in zip(centre_sets, run_stats):
        # Reinitialise empty clusters at the point farthest from its nearest centre.
        means = np.where(
            sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], farthest
        )
        within_ss = max(cost - sizes @ squared_norms(means - centres), 0.0)
        clusterings.append(Clustering(centres, sizes, means, float(within_ss)))
    return clusterings
