"""Cluster centroid computation and nearest-centroid assignment."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from leafline.functions.geometry import (
    difference_of_squares,
    distances,
    group_sums,
    find_nearest,
    squared_norms,
)
from leafline.operators.batches import add
from leafline.operators.points import Points

# Cap the cluster count because centroids are sent to every task. Clusters are labelled
# manually, so exceeding the limit indicates that the wrong column was used.
MAX_CLUSTERS_SETTING = "spark.leafline.maxClusters"
_MAX_CLUSTERS = 10_000

# Maps cluster id to (point count, vector sum, sum of squared norms).
_ClusterTotals = dict[int, tuple[int, np.ndarray, float]]


@dataclass(frozen=True)
class Clusters:
    """Cluster sizes, centroids and within-cluster sums of squares, sorted by cluster id."""

    ids: np.ndarray
    sizes: np.ndarray
    centres: np.ndarray
    within_ss: np.ndarray

    @classmethod
    def of(cls, points: Points, cluster_col: str = "cluster_id") -> "Clusters":
        """Compute cluster statistics in one pass. ``cluster_col`` must not contain nulls."""
        return cls._from_totals(
            points.aggregate(
                _compute_cluster_totals, _make_totals_merger(points), [cluster_col]
            )
        )

    @classmethod
    def _from_totals(cls, totals: _ClusterTotals | None) -> "Clusters":
        if not totals:
            return cls(
                np.empty(0, int), np.empty(0, int), np.empty((0, 0)), np.empty(0)
            )
        ids = sorted(totals)
        sizes, sums, sums_of_squares = map(np.array, zip(*map(totals.get, ids)))
        centroids = sums / sizes[:, None]
        within_ss = difference_of_squares(
            sums_of_squares, sizes * squared_norms(centroids)
        )
        return cls(np.array(ids), sizes, centroids, within_ss)

    def __len__(self) -> int:
        return len(self.ids)

    @property
    def n_points(self) -> int:
        """The total number of points across all clusters."""
        return int(self.sizes.sum())

    def positions(self, cluster_ids: np.ndarray) -> np.ndarray:
        """Return the index of each given cluster id in the per-cluster arrays."""
        return np.searchsorted(self.ids, cluster_ids)

    def nearest_to(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid id and distance, breaking ties by lowest id."""
        indices, min_distances = find_nearest(distances(vectors, self.centres))
        return self.ids[indices], min_distances

    def own_distances(self, vectors: np.ndarray, cluster_ids: np.ndarray) -> np.ndarray:
        """Return the distance from each vector to the centroid of its assigned cluster."""
        return np.sqrt(
            squared_norms(vectors - self.centres[self.positions(cluster_ids)])
        )

    def assign(self, points: Points) -> DataFrame:
        """Add the nearest centroid's ``cluster_id`` and ``distance``, or nulls if none exists."""
        if not len(self):
            null_exprs = "int(NULL) AS cluster_id", "double(NULL) AS distance"
            return points.rows.selectExpr("*", *null_exprs)
        return points.with_columns("cluster_id int, distance double", self.nearest_to)

    def refined(self, points: Points, max_iterations: int) -> "Clusters":
        """Run up to ``max_iterations`` k-means iterations, stopping early on convergence."""
        current = self
        for _ in range(max_iterations if len(self) else 0):
            updated = current._step(points)
            if np.array_equal(updated.centres, current.centres):
                break
            current = updated
        return current

    def _step(self, points: Points) -> "Clusters":
        def compute_partial_totals(vectors: np.ndarray) -> _ClusterTotals:
            return _compute_cluster_totals(vectors, self.nearest_to(vectors)[0])

        return self._from_totals(
            points.aggregate(compute_partial_totals, _make_totals_merger(points))
        )


def get_nearest_to_centroids(points: Points, id_col: str, top_n: int) -> DataFrame:
    """Return the ``top_n`` points in each cluster that are nearest to its centroid.

    Spark applies the rank limit before the shuffle, so no task receives a whole cluster.
    """
    clusters = Clusters.of(points)

    def compute_distances_and_sizes(
        vectors: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            clusters.own_distances(vectors, ids),
            clusters.sizes[clusters.positions(ids)],
        )

    rank_expr = f"row_number() OVER (PARTITION BY cluster_id ORDER BY round(distance, 6), {id_col})"
    return (
        points.with_columns(
            "distance double, cluster_size long",
            compute_distances_and_sizes,
            ["cluster_id"],
        )
        .selectExpr(
            "cluster_id", f"{rank_expr} AS place", id_col, "distance", "cluster_size"
        )
        .filter(f"place <= {top_n}")
    )


def _compute_cluster_totals(
    vectors: np.ndarray, cluster_ids: np.ndarray
) -> _ClusterTotals:
    ids, cluster_indices, sizes = np.unique(
        cluster_ids, return_inverse=True, return_counts=True
    )
    sums = group_sums(vectors, cluster_indices, len(ids))
    return dict(
        zip(
            ids.tolist(),
            zip(sizes, sums, np.bincount(cluster_indices, squared_norms(vectors))),
        )
    )


def _make_totals_merger(
    points: Points,
) -> Callable[[_ClusterTotals, _ClusterTotals], _ClusterTotals]:
    max_clusters = int(
        points.rows.sparkSession.conf.get(MAX_CLUSTERS_SETTING, str(_MAX_CLUSTERS))
    )

    def merge(left: _ClusterTotals, right: _ClusterTotals) -> _ClusterTotals:
        totals = add(left, right)
        if len(totals) > max_clusters:
            raise ValueError(
                f"more than {max_clusters} different cluster ids; see {MAX_CLUSTERS_SETTING}"
            )
        return totals

    return merge
