"""Train linear classifiers on positive and unlabelled (PU) examples.

The risk is the non-negative estimator of Kiryo et al., "Positive-Unlabeled Learning with
Non-Negative Risk Estimator" (2017), under the sigmoid loss. The class prior is the best-bin
estimate of Garg et al., "Mixture Proportion Estimation and PU Learning" (2021).

Weight vectors contain one coefficient per feature, followed by the intercept. ``l2_penalty`` is
either a scalar or one value per feature.
"""

from collections.abc import Callable

import numpy as np
from numpy.typing import ArrayLike

_STEPS, _BATCH_ROWS = 600, 512
_LEARNING_RATE = 0.05
# Minimum standard deviation, so near-constant features are not scaled up to unit variance.
_MIN_SPREAD = 0.03
_PRIOR_RANGE = (0.01, 0.99)

# Maps the positive and unlabelled margins to the loss gradients with respect to each.
LossGradientFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return a score between 0 and 1 for each row."""
    return _sigmoid(_margins(features, weights))


def fit_ranker(
    positive: np.ndarray, unlabelled: np.ndarray, l2_penalty: ArrayLike
) -> np.ndarray:
    """Fit a positive-vs-unlabelled logistic regression, which ranks well without a class prior."""
    return _descend(
        positive, unlabelled, l2_penalty, lambda p, u: (-_sigmoid(-p), _sigmoid(u))
    )


def estimate_prior(positive_hist: np.ndarray, unlabelled_hist: np.ndarray) -> float:
    """Estimate the fraction of positives in the unlabelled data from ranker score histograms.

    Above a score that no negative reaches, the unlabelled tail probability equals the prior times
    the positive one. The chosen threshold minimises the upper confidence bound on their ratio.
    """
    tail_p, tail_u = (
        np.cumsum(counts[::-1]) / counts.sum()
        for counts in (positive_hist, unlabelled_hist)
    )
    tail_p, tail_u = tail_p[tail_p > 0], tail_u[tail_p > 0]
    error_bound = positive_hist.sum() ** -0.5 + unlabelled_hist.sum() ** -0.5
    best_bin = np.argmin((tail_u + error_bound) / tail_p)
    return float(np.clip(tail_u[best_bin] / tail_p[best_bin], *_PRIOR_RANGE))


def non_negative_risk(
    positive_scores: np.ndarray, unlabelled_scores: np.ndarray, prior: float
) -> float:
    """Estimate a classifier's error rate from its scores using the non-negative PU risk."""
    negative_class_risk = unlabelled_scores.mean() - prior * positive_scores.mean()
    return float(prior * (1 - positive_scores.mean()) + max(0, negative_class_risk))


def fit_classifier(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, l2_penalty: ArrayLike
) -> np.ndarray:
    """Fit a linear classifier by minimising ``non_negative_risk``."""

    def compute_loss_gradients(
        margin_p: np.ndarray, margin_u: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        p, u = _sigmoid(margin_p), _sigmoid(margin_u)
        if u.mean() >= prior * p.mean():
            return -2 * prior * p * (1 - p), u * (1 - u)
        # A negative-class risk estimate below zero indicates overfitting, so drop that term.
        return -prior * p * (1 - p), np.zeros_like(u)

    return _descend(positive, unlabelled, l2_penalty, compute_loss_gradients)


def _descend(
    positive: np.ndarray,
    unlabelled: np.ndarray,
    l2_penalty: ArrayLike,
    loss_gradient_fn: LossGradientFn,
) -> np.ndarray:
    """Run mini-batch Adam on standardised features and return weights on the original scale."""
    mean = unlabelled.mean(axis=0)
    std = np.maximum(unlabelled.std(axis=0), _MIN_SPREAD)
    rng = np.random.default_rng(0)
    # Heavily penalised weights stay small and would oscillate under Adam's uniform step size.
    l2_penalty = np.broadcast_to(l2_penalty, len(mean))
    learning_rates = _LEARNING_RATE * np.append(
        np.sqrt(l2_penalty.min() / l2_penalty), 1
    )

    def sample_batch(rows: np.ndarray) -> np.ndarray:
        fits_in_batch = len(rows) <= _BATCH_ROWS
        return (
            rows if fits_in_batch else rows[rng.integers(len(rows), size=_BATCH_ROWS)]
        )

    standardised_weights, weights, moment1, moment2 = np.zeros((4, len(mean) + 1))
    for step in range(1, _STEPS + 1):
        batches = sample_batch(positive), sample_batch(unlabelled)
        margins = (_margins(batch, weights) for batch in batches)
        gradient = np.append(l2_penalty * standardised_weights[:-1], 0)
        for batch, margin_grad in zip(batches, loss_gradient_fn(*margins), strict=True):
            centred_grad = (
                margin_grad.astype(batch.dtype) @ batch / len(batch)
                - margin_grad.mean() * mean
            )
            gradient += np.append(centred_grad / std, margin_grad.mean())
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.999 * moment2 + 0.001 * gradient**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.999**step)) + 1e-8)
        )
        standardised_weights = (
            standardised_weights - learning_rates * (1 - step / _STEPS) * direction
        )
        coefficients = standardised_weights[:-1] / std
        weights = np.append(
            coefficients, standardised_weights[-1] - coefficients @ mean
        )
    return weights


def _margins(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return features @ weights[:-1].astype(features.dtype) + weights[-1]


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
