"""Standardisation and PCA for vectors, each fitted in a single pass."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from leafline.operators.points import Points

N_COMPONENTS = 50

# Count, mean, centred sums of squares or cross-products, minimum and maximum.
_Moments = tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Scaler:
    """Scales each dimension to mean 0 and population variance 1; constant dimensions become 0."""

    count: int
    mean: np.ndarray
    std: np.ndarray

    @classmethod
    def fit(cls, points: Points) -> "Scaler":
        """Fit on all points. Empty input gives a scaler with no dimensions."""
        return cls(
            *_apply_to_moments(points, _compute_scaling_params, with_products=False)
        )

    @property
    def divisor(self) -> np.ndarray:
        """The standard deviation, or 1 for a constant dimension."""
        return np.where(self.std > 0, self.std, 1)

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) / self.divisor


@dataclass(frozen=True)
class PrincipalComponents:
    """Standardises vectors and projects them onto their principal components."""

    scaler: Scaler
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls, points: Points, n_components: int = N_COMPONENTS
    ) -> "PrincipalComponents":
        """Fit on all points; ``count`` points yield at most ``count - 1`` components."""

        def decompose(moments: _Moments) -> tuple:
            scaler = Scaler(*_compute_scaling_params(moments))
            dof = max(scaler.count - 1, 0)
            covariance = (
                moments[2] / np.outer(scaler.divisor, scaler.divisor) / max(dof, 1)
            )
            variances, axes = np.linalg.eigh(covariance)
            top_indices = np.argsort(-variances)[: min(n_components, dof)]
            axes = axes[:, top_indices] * np.where(
                axes[:, top_indices].sum(axis=0) < 0, -1, 1
            )
            return (
                _compute_scaling_params(moments),
                axes,
                np.maximum(variances[top_indices], 0),
                np.trace(covariance),
            )

        scaling_params, axes, variances, total_variance = _apply_to_moments(
            points, decompose, with_products=True
        )
        return cls(Scaler(*scaling_params), axes, variances, float(total_variance))

    @classmethod
    def from_arrays(cls, arrays: dict[str, np.ndarray]) -> "PrincipalComponents":
        """Restore a fitted model from the output of ``to_arrays``."""
        scaler = Scaler(int(arrays["count"]), arrays["mean"], arrays["std"])
        return cls(
            scaler, arrays["axes"], arrays["variances"], float(arrays["total_variance"])
        )

    def to_arrays(self) -> dict[str, np.ndarray]:
        """Return the scaling parameters and components as named arrays for serialisation."""
        pca_fields = {
            name: value for name, value in vars(self).items() if name != "scaler"
        }
        return {
            name: np.asarray(value)
            for name, value in (vars(self.scaler) | pca_fields).items()
        }

    @property
    def ratios(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return (
            self.variances / self.total_variance
            if self.total_variance
            else 0 * self.variances
        )

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        return self.scaler(vectors) @ self.axes


def standardise_points(points: Points) -> Points:
    """Fit a scaler on the points and return them standardised."""
    return points.mapped(Scaler.fit(points))


def _compute_scaling_params(moments: _Moments) -> tuple[int, np.ndarray, np.ndarray]:
    count, mean, scatter, minimum, maximum = moments
    sum_squares = scatter if scatter.ndim == 1 else np.diag(scatter)
    is_constant = minimum == maximum
    std = np.where(is_constant, 0, np.sqrt(sum_squares / max(count, 1)))
    return count, np.where(is_constant, minimum, mean), std


def _apply_to_moments(
    points: Points, finalise: Callable[[_Moments], tuple], with_products: bool
) -> tuple:
    """Aggregate the moments of the points and apply ``finalise`` to them.

    Blocks are centred on their own mean and merged pairwise to avoid catastrophic cancellation.
    """
    product = np.outer if with_products else np.multiply

    def compute_moments(vectors: np.ndarray) -> _Moments:
        mean = vectors.mean(axis=0)
        centred = vectors - mean
        scatter = (
            centred.T @ centred
            if with_products
            else np.einsum("ij,ij->j", centred, centred)
        )
        return len(vectors), mean, scatter, vectors.min(axis=0), vectors.max(axis=0)

    def merge_moments(left: _Moments, right: _Moments) -> _Moments:
        counts, means, scatters, minima, maxima = zip(left, right)
        delta = means[1] - means[0]
        weight = counts[1] / sum(counts)
        scatter = scatters[0] + scatters[1] + product(delta, delta) * counts[0] * weight
        return (
            sum(counts),
            means[0] + delta * weight,
            scatter,
            np.minimum(*minima),
            np.maximum(*maxima),
        )

    empty = np.empty(0)
    empty_moments = 0, empty, product(empty, empty), empty, empty
    if with_products:
        # The scatter matrix is quadratic in the number of dimensions, so finalise on an executor.
        return points.aggregate(
            compute_moments, merge_moments, finish=finalise
        ) or finalise(empty_moments)
    return finalise(points.aggregate(compute_moments, merge_moments) or empty_moments)
