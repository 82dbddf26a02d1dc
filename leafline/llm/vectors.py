"""Shared helpers for embedding operators: vector validation and cosine similarity."""

import numpy as np

# Spark orders NaN above infinity, so the first condition rejects both.
VALID_EMBEDDING_PREDICATE = (
    "coalesce(array_max(embedding) < double('inf') AND array_min(embedding) > double('-inf')"
    " AND (array_max(embedding) != 0 OR array_min(embedding) != 0)"
    " AND size(array_compact(embedding)) = size(embedding), false)"
)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Normalise valid vectors to unit length, in double precision."""
    vectors = _rescale(vectors)
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the float64 cosine similarity matrix between the rows of ``left`` and ``right``."""
    left, right = _rescale(left), _rescale(right)
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def paired_cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return cosine similarity along the last axis. Equal pairs score the same at any position."""
    left, right = _rescale(left), _rescale(right)
    norm_products = np.linalg.norm(left, axis=-1) * np.linalg.norm(right, axis=-1)
    return (left * right).sum(axis=-1) / norm_products


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale losslessly by a power of two to prevent overflow or underflow when squaring."""
    _, exponent = np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))
    return np.ldexp(vectors.astype(float), -exponent)
