"""Mini-batch forward and backward passes of a compact image network, distributed by ``training``.

The backbone encodes each 4x4 patch of a thumbnail, pools the patch features and projects the result
to an embedding, which feeds the heads. Each layer returns its output and a backward function. That
function takes the output gradient, stores the layer's weight gradients and returns the input
gradient. The first layer returns no input gradient, since pixels aren't trainable.
"""

from collections.abc import Callable

import numpy as np

from leafline.domain import (
    EMBEDDING_SIZE,
    HEAD_WEIGHTS,
    INTENSITY_TARGET,
    PROJECTION_SIZE,
)
from leafline.functions.tensors import normalise

# One matrix per layer; its last row is the bias.
Weights = dict[str, np.ndarray]
Shapes = dict[str, tuple[int, int]]
_BackwardFn = Callable[[np.ndarray, Weights], np.ndarray | None]

SIDE = 32
_PATCH, _CHANNELS, _HIDDEN = 4, 48, 64

BACKBONE: Shapes = {
    "patch": (3 * _PATCH * _PATCH, _CHANNELS),
    "mix": (_CHANNELS, _CHANNELS),
    "embed": (2 * _CHANNELS, EMBEDDING_SIZE),
}
PROJECTION: Shapes = {
    "narrow": (EMBEDDING_SIZE, _HIDDEN),
    "project": (_HIDDEN, PROJECTION_SIZE),
}

# Indices that reorder a flattened thumbnail patch by patch, with channels in RGB order.
_POSITIONS = np.arange(3 * SIDE**2).reshape(-1, _PATCH, SIDE // _PATCH, _PATCH, 3)
_PATCH_ORDER = _POSITIONS[..., ::-1].swapaxes(1, 2).ravel()
# Lookup table of ``normalise`` for every uint8 value: 256 entries each for red, green and blue.
_NORMALISATION_LUT = normalise(np.arange(256)[:, None]).T.astype(np.float32).ravel()
_CHANNEL_OFFSETS = np.arange(3 * SIDE**2, dtype=np.uint16) % 3 * 256


def health_head_shapes(n_classes: int) -> Shapes:
    """Return layer shapes for the auxiliary class, main 'fused' and stress-intensity heads."""
    return {
        "cls": (EMBEDDING_SIZE, n_classes),
        "decide": (EMBEDDING_SIZE, _HIDDEN),
        "fused": (_HIDDEN, n_classes),
        "intensity": (EMBEDDING_SIZE, 1),
    }


def init_weights(shapes: Shapes, seed: int) -> Weights:
    """Initialise layers with variance-preserving (LeCun normal) weights and zero biases."""
    rng = np.random.default_rng(seed)
    return {
        name: np.pad(rng.normal(0, shape[0] ** -0.5, shape), ((0, 1), (0, 0))).astype(
            np.float32
        )
        for name, shape in shapes.items()
    }


def embed(weights: Weights, thumbnails: np.ndarray) -> np.ndarray:
    """Compute embeddings for a batch of thumbnails."""
    return _backbone_forward(weights, thumbnails)[0]


def class_probabilities(weights: Weights, thumbnails: np.ndarray) -> np.ndarray:
    """Compute the 'fused' head's class probabilities for a batch of thumbnails."""
    logits, _ = _head_forward(weights, "decide", "fused", embed(weights, thumbnails))
    return _softmax(logits.astype(float))


def contrastive_gradients(
    weights: Weights, views: np.ndarray, temperature: float
) -> tuple[float, Weights]:
    """Compute the contrastive loss and gradients. Rows 2i and 2i + 1 are views of the same image.

    Mean-centring each batch prevents the initial projections from collapsing to one direction.
    """
    embeddings, backbone_backward = _backbone_forward(weights, views)
    projections, head_backward = _head_forward(
        weights, "narrow", "project", _mean_centre(embeddings)
    )
    norms = np.maximum(np.linalg.norm(projections, axis=1, keepdims=True), 1e-12)
    unit_vectors = projections / norms
    similarity = unit_vectors @ unit_vectors.T / temperature
    np.fill_diagonal(similarity, -np.inf)
    loss, d_similarity = _cross_entropy(similarity, np.arange(len(views)) ^ 1)

    d_unit_vectors = (d_similarity + d_similarity.T) @ unit_vectors / temperature
    radial_component = (d_unit_vectors * unit_vectors).sum(axis=1, keepdims=True)
    gradients: Weights = {}
    d_embeddings = head_backward(
        (d_unit_vectors - radial_component * unit_vectors) / norms, gradients
    )
    backbone_backward(_mean_centre(d_embeddings), gradients)
    return loss, gradients


def health_gradients(
    weights: Weights,
    thumbnails: np.ndarray,
    labels: np.ndarray,
    heads_only: bool = False,
) -> tuple[float, Weights]:
    """Compute the three heads' weighted loss and gradients; ``heads_only`` omits the backbone's."""
    embeddings, backbone_backward = _backbone_forward(weights, thumbnails)
    heads = {
        "cls": _dense_forward(weights, "cls", embeddings, rectify=False),
        "fused": _head_forward(weights, "decide", "fused", embeddings),
        "intensity": _dense_forward(weights, "intensity", embeddings, rectify=False),
    }
    total_loss = 0.0
    d_embeddings = np.zeros_like(embeddings)
    gradients: Weights = {}
    for name, (output, head_backward) in heads.items():
        if name == "intensity":
            loss, d_output = _intensity_loss(output)
        else:
            loss, d_output = _cross_entropy(output, labels)
        total_loss += HEAD_WEIGHTS[name] * loss
        d_embeddings += head_backward(HEAD_WEIGHTS[name] * d_output, gradients)
    if not heads_only:
        backbone_backward(d_embeddings, gradients)
    return total_loss, gradients


def _dense_forward(
    weights: Weights,
    name: str,
    inputs: np.ndarray,
    rectify: bool = True,
    is_first: bool = False,
) -> tuple[np.ndarray, _BackwardFn]:
    matrix = weights[name][:-1]
    bias = weights[name][-1]
    output = inputs @ matrix
    output += bias
    if rectify:
        np.maximum(output, 0, out=output)

    def backward(d_output: np.ndarray, gradients: Weights) -> np.ndarray | None:
        d_output = d_output * (output > 0) if rectify else d_output
        gradient = gradients[name] = np.empty(weights[name].shape, d_output.dtype)
        np.matmul(inputs.T, d_output, out=gradient[:-1])
        d_output.sum(axis=0, out=gradient[-1])
        return None if is_first else d_output @ matrix.T

    return output, backward


def _head_forward(
    weights: Weights, hidden_layer: str, output_layer: str, inputs: np.ndarray
) -> tuple[np.ndarray, _BackwardFn]:
    hidden, hidden_backward = _dense_forward(weights, hidden_layer, inputs)
    output, output_backward = _dense_forward(
        weights, output_layer, hidden, rectify=False
    )
    return output, lambda d_output, gradients: hidden_backward(
        output_backward(d_output, gradients), gradients
    )


def _extract_patches(thumbnails: np.ndarray) -> np.ndarray:
    """Return normalised pixel values with one row per patch."""
    pixels = thumbnails.reshape(len(thumbnails), 3 * SIDE**2).take(_PATCH_ORDER, axis=1)
    if pixels.dtype == np.uint8:
        normalised = _NORMALISATION_LUT.take(pixels + _CHANNEL_OFFSETS)
    else:
        normalised = normalise(pixels.reshape(-1, 3)[:, ::-1]).astype(np.float32)
    return normalised.reshape(-1, 3 * _PATCH**2)


def _backbone_forward(
    weights: Weights, thumbnails: np.ndarray
) -> tuple[np.ndarray, _BackwardFn]:
    grid_size = SIDE // _PATCH
    patches, patch_backward = _dense_forward(
        weights, "patch", _extract_patches(thumbnails), is_first=True
    )
    features, mix_backward = _dense_forward(weights, "mix", patches)
    features = features.reshape(len(thumbnails), grid_size**2, _CHANNELS)
    max_patch_indices = (
        features.argmax(axis=1) + grid_size**2 * np.arange(len(features))[:, None]
    )
    max_indices = max_patch_indices * _CHANNELS + np.arange(_CHANNELS)
    pooled = np.concatenate(
        [features.sum(axis=1) / grid_size**2, features.take(max_indices)], axis=1
    )
    embeddings, embed_backward = _dense_forward(weights, "embed", pooled)

    def backward(d_embeddings: np.ndarray, gradients: Weights) -> None:
        d_pooled = embed_backward(d_embeddings, gradients)
        d_features = (d_pooled[:, :_CHANNELS] / grid_size**2).repeat(
            grid_size**2, axis=0
        )
        d_features.put(
            max_indices, d_features.take(max_indices) + d_pooled[:, _CHANNELS:]
        )
        patch_backward(mix_backward(d_features, gradients), gradients)

    return embeddings, backward


def _mean_centre(batch: np.ndarray) -> np.ndarray:
    return batch - batch.mean(axis=0)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _cross_entropy(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    d_logits = _softmax(logits)
    row_indices = np.arange(len(labels))
    loss = -np.log(np.maximum(d_logits[row_indices, labels], 1e-30)).mean()
    d_logits[row_indices, labels] -= 1
    return float(loss), d_logits / len(labels)


def _intensity_loss(output: np.ndarray) -> tuple[float, np.ndarray]:
    intensity = (1 + np.tanh(output / 2)) / 2
    error = intensity - INTENSITY_TARGET
    return float((error**2).mean()), 2 * error * intensity * (1 - intensity) / len(
        output
    )
