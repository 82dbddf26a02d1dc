"""Image preprocessing for network input: resizing and channel normalisation."""

import numpy as np

# Input size and RGB channel statistics of networks pre-trained on ImageNet.
INPUT_SIDE = 224
CHANNEL_MEANS = (0.485, 0.456, 0.406)
CHANNEL_STDS = (0.229, 0.224, 0.225)

# Cache resampling weights up to this size, where computing them costs more than applying them.
_MAX_CACHED_SIDE = 128
_WEIGHTS_CACHE: dict[tuple[int, int], np.ndarray] = {}


def resampling_weights(size: int, new_size: int) -> np.ndarray:
    """Build the bilinear resampling matrix for one axis, with antialiasing when downsampling."""
    scale = size / new_size
    offsets = (np.arange(new_size)[:, None] + 0.5) * scale - (np.arange(size) + 0.5)
    weights = np.maximum(0, 1 - np.abs(offsets) / max(1, scale))
    return weights / weights.sum(axis=1, keepdims=True)


def resize(image: np.ndarray, size: int) -> np.ndarray:
    """Resize to ``size`` x ``size`` pixels without rounding the values."""
    height, width, _ = image.shape
    channels = image.transpose(2, 0, 1).astype(float, order="C")
    resized = _get_cached_weights(height, size) @ (
        channels @ _get_cached_weights(width, size).T
    )
    return resized.transpose(1, 2, 0)


def to_bytes(image: np.ndarray) -> np.ndarray:
    """Clip pixel values to 0-255 and round to uint8."""
    return np.rint(np.clip(image, 0, 255)).astype(np.uint8)


def normalise(images: np.ndarray) -> np.ndarray:
    """Convert BGR values in 0-255 to RGB normalised with the ImageNet statistics."""
    return (images[..., ::-1] / 255 - CHANNEL_MEANS) / CHANNEL_STDS


def to_input_tensor(image: np.ndarray, size: int = INPUT_SIDE) -> np.ndarray:
    """Convert an image to a normalised RGB tensor of shape (3, size, size).

    Normalising before resizing is cheaper, and equivalent because the resampling weights sum to 1.
    """
    return resize(normalise(image), size).transpose(2, 0, 1)


def _get_cached_weights(size: int, new_size: int) -> np.ndarray:
    if max(size, new_size) > _MAX_CACHED_SIDE:
        return resampling_weights(size, new_size)
    if (size, new_size) not in _WEIGHTS_CACHE:
        _WEIGHTS_CACHE[size, new_size] = resampling_weights(size, new_size)
    return _WEIGHTS_CACHE[size, new_size]
