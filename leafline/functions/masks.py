"""Leaf segmentation masks and morphological cleanup for a colour-balanced image."""

from collections.abc import Callable

import numpy as np

from leafline.functions.colour import excess_green, to_hsv

# Pixels with an excess-green index above this threshold are classified as green.
GREEN_THRESHOLD = 10

# HSV thresholds for leaf tissue: (min hue, max hue, min saturation, min value).
TISSUE_COLOURS = {
    "green": (30, 90, 30, 30),
    "yellow": (20, 35, 40, 40),
    "purple": (155, 180, 30, 50),
}


def green_mask(image: np.ndarray) -> np.ndarray:
    """Return a mask of the pixels whose excess-green index exceeds ``GREEN_THRESHOLD``."""
    return excess_green(image) > GREEN_THRESHOLD


def tissue_masks(image: np.ndarray) -> np.ndarray:
    """Return a stack of masks, one per entry of ``TISSUE_COLOURS``. Masks may overlap."""
    hue, saturation, value = to_hsv(image)
    return np.stack(
        [
            (hue >= min_hue)
            & (hue <= max_hue)
            & (saturation >= min_sat)
            & (value >= min_value)
            for min_hue, max_hue, min_sat, min_value in TISSUE_COLOURS.values()
        ]
    )


def dilate(mask: np.ndarray) -> np.ndarray:
    """Dilate the mask with a 5x5 disc structuring element (rows of 1, 5, 5, 5 and 1 pixels).

    Positions outside the image are ignored.
    """
    height, width = mask.shape
    padded = np.zeros((height + 4, width + 4), dtype=bool)
    padded[2:-2, 2:-2] = mask
    middle_rows = padded[1:-3] | padded[2:-2] | padded[3:-1]
    dilated = padded[:-4, 2:-2] | padded[4:, 2:-2]
    for shift in range(5):
        dilated |= middle_rows[:, shift : shift + width]
    return dilated


def erode(mask: np.ndarray) -> np.ndarray:
    """Erode the mask with the same structuring element as ``dilate``."""
    return ~dilate(~mask)


def morphology_stages(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the mask after erosion, opening (removes noise) and closing (fills holes)."""
    eroded = _apply_twice(erode, mask)
    opened = _apply_twice(dilate, eroded)
    return eroded, opened, _apply_twice(erode, _apply_twice(dilate, opened))


def leaf_mask(image: np.ndarray) -> np.ndarray:
    """Return the union of the green and tissue masks, cleaned by opening and closing."""
    return morphology_stages(green_mask(image) | tissue_masks(image).any(axis=0))[-1]


def _apply_twice(
    operation: Callable[[np.ndarray], np.ndarray], mask: np.ndarray
) -> np.ndarray:
    return operation(operation(mask))
