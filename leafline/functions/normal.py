"""Quantile transform between values and normal scores, defined by a column's quantile knots."""

import math

import numpy as np

# Compare values and knots at this precision, so interpolation error can't break a tie.
_DECIMALS = 9
# Clip probabilities this far from 0 and 1, where the normal quantile is infinite.
_CDF_MARGIN = 1e-7

# Lookup table for the lower half of the standard normal CDF. Four Taylor terms from the nearest
# grid point approximate the CDF and its inverse to about 1e-12.
_GRID = np.linspace(-9, 0, 9 * 1024 + 1)
_CDF_TABLE = np.array([math.erfc(-score / math.sqrt(2)) / 2 for score in _GRID])


def to_scores(values: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Map finite values to normal scores using their quantile rank among the knots.

    A value that equals several knots gets their average rank, except at the minimum and maximum.
    """
    values = _safe_round(values)
    knots = _safe_round(knots)
    left = np.searchsorted(knots, values, side="left")
    right = np.searchsorted(knots, values, side="right")
    interpolated = np.interp(values, knots, np.arange(len(knots)))
    probs = np.where(right > left, (left + right - 1) / 2, interpolated) / max(
        len(knots) - 1, 1
    )
    probs = np.select([values <= knots[0], values >= knots[-1]], [0.0, 1.0], probs)
    return _quantile(np.clip(probs, _CDF_MARGIN, 1 - _CDF_MARGIN))


def from_scores(scores: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Map finite normal scores back to the original scale of the knots."""
    return np.interp(_cdf(scores), np.linspace(0, 1, len(knots)), knots)


def _safe_round(values: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        rounded = np.round(values, _DECIMALS)
    return np.where(np.isfinite(rounded), rounded, values)


def _quantile(probs: np.ndarray) -> np.ndarray:
    tail_probs = np.minimum(probs, 1 - probs)
    grid_index = np.searchsorted(_CDF_TABLE, tail_probs)
    z = _GRID[grid_index]
    t = (tail_probs - _CDF_TABLE[grid_index]) / _pdf(z)
    scores = z + t * (
        1 + t * (z / 2 + t * ((1 + 2 * z**2) / 6 + t * (7 + 6 * z**2) * z / 24))
    )
    return np.where(probs > 0.5, -scores, scores)


def _cdf(scores: np.ndarray) -> np.ndarray:
    tail_scores = np.maximum(-np.abs(scores), _GRID[0])
    grid_index = np.searchsorted(_GRID, tail_scores)
    z = _GRID[grid_index]
    h = tail_scores - z
    series = h * (1 + h * (-z / 2 + h * ((z**2 - 1) / 6 + h * (3 - z**2) * z / 24)))
    probs = _CDF_TABLE[grid_index] + _pdf(z) * series
    return np.where(scores > 0, 1 - probs, probs)


def _pdf(scores: np.ndarray) -> np.ndarray:
    return np.exp(-(scores**2) / 2) / math.sqrt(2 * math.pi)
