"""Colour operations on a single image: a uint8 BGR array of shape (height, width, 3)."""

import numpy as np

# Fixed BGR gains, in percent, that correct the colour cast of a typical purple grow light.
GROW_LIGHT_GAINS = (130, 35, 145)
# Hue is stored in steps of two degrees, so that it fits in a byte.
HUE_STEPS = 180

_EPSILON = 1e-6


def split_channels(image: np.ndarray) -> np.ndarray:
    """Return the blue, green and red planes as int32 to avoid overflow in integer arithmetic."""
    return np.moveaxis(image, -1, 0).astype(np.int32, order="C")


def channel_sums(image: np.ndarray) -> np.ndarray:
    """Return the sum of each channel."""
    return split_channels(image).reshape(3, -1).sum(axis=1, dtype=np.int64)


def channel_means(image: np.ndarray) -> np.ndarray:
    """Return the mean of each channel."""
    return channel_sums(image) / (image.size // 3)


def grey_world_gains(means: np.ndarray) -> np.ndarray:
    """Return the gains that scale the three channel means to their overall average."""
    blue, green, red = smoothed_means = means + _EPSILON
    return (blue + green + red) / 3 / smoothed_means


def apply_grey_world(image: np.ndarray) -> np.ndarray:
    """Apply grey-world white balance, clipping to 255 and rounding down."""
    return np.minimum(image * grey_world_gains(channel_means(image)), 255).astype(
        np.uint8
    )


def apply_fixed_gains(
    image: np.ndarray, gains: tuple[int, int, int]
) -> tuple[np.ndarray, int]:
    """Apply percentage gains exactly. Return the image and the number of clipped values."""
    scaled = image * np.array(gains, dtype=np.int32)
    corrected = np.minimum(scaled // 100, 255).astype(np.uint8)
    return corrected, np.count_nonzero(scaled > 255 * 100)


def excess_green(image: np.ndarray) -> np.ndarray:
    """Return each pixel's excess-green index (ExG), from -255 to 510. Black maps to 0."""
    blue, green, red = split_channels(image)
    return 255 * (2 * green - red - blue) / (red + green + blue + _EPSILON)


def to_hsv(image: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hue (0-179), saturation and value (0-255), rounded half up in integer arithmetic."""
    blue, green, red = channels = split_channels(image)
    value = channels.max(axis=0)
    chroma = value - channels.min(axis=0)
    hue_numerator = np.where(
        value == red,
        green - blue,
        np.where(value == green, 2 * chroma + blue - red, 4 * chroma + red - green),
    )
    hue = _divide_half_up(HUE_STEPS // 6 * hue_numerator, chroma) % HUE_STEPS
    return hue, _divide_half_up(255 * chroma, value), value


def normalised_histogram(values: np.ndarray, span: int, n_bins: int) -> np.ndarray:
    """Return the fraction of values in each of ``n_bins`` equal-width bins over ``[0, span)``."""
    return np.bincount(values.ravel() * n_bins // span, minlength=n_bins) / max(
        values.size, 1
    )


def _divide_half_up(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return (2 * numerator + denominator) // np.maximum(2 * denominator, 1)
