"""Random image augmentations that make a network invariant to irrelevant changes in a leaf."""

from dataclasses import dataclass

import numpy as np

from leafline.functions.tensors import INPUT_SIDE, resize, to_bytes

# Luma coefficients in BGR order (ITU-R BT.601).
_LUMA_WEIGHTS = np.array([0.114, 0.587, 0.299])
_MAX_ASPECT_RATIO = 4 / 3
# Colour-space transforms: the identity, and the cross-product matrix of the grey axis.
_IDENTITY = np.eye(3)
_HUE_ROTATION_GENERATOR = np.array([[0, -1, 1], [1, 0, -1], [-1, 1, 0]]) / np.sqrt(3)


@dataclass(frozen=True)
class AugmentationConfig:
    """Augmentation strength settings. ``*_chance`` fields are probabilities."""

    least_area: float
    colour_strength: float
    hue_turns: float = 0.2
    jitter_chance: float = 1.0
    grey_chance: float = 0.0
    upside_down_chance: float = 0.0
    tilt_degrees: float = 0.0
    blur_sigmas: tuple[float, float] | None = None

    def view(
        self, image: np.ndarray, size: int, rng: np.random.Generator
    ) -> np.ndarray:
        """Generate a randomly augmented view of ``size`` x ``size`` pixels."""
        view = resize(_random_crop(image, self.least_area, rng), size)
        if rng.random() < 0.5:
            view = view[:, ::-1]
        if rng.random() < self.upside_down_chance:
            view = view[::-1]
        if rng.random() < self.jitter_chance:
            view = _colour_jitter(view, self.colour_strength, self.hue_turns, rng)
        if rng.random() < self.grey_chance:
            view = np.repeat((view @ _LUMA_WEIGHTS)[..., None], 3, axis=-1)
        if self.tilt_degrees:
            view = _rotate(
                view, np.radians(rng.uniform(-self.tilt_degrees, self.tilt_degrees))
            )
        if self.blur_sigmas:
            view = _blur(view, rng.uniform(*self.blur_sigmas) * size / INPUT_SIDE)
        return to_bytes(view)


CONTRASTIVE = AugmentationConfig(
    0.3, 0.4, jitter_chance=0.8, grey_chance=0.2, blur_sigmas=(0.1, 2.0)
)
SUPERVISED = AugmentationConfig(0.7, 0.35, upside_down_chance=0.5, tilt_degrees=15)


def _random_crop(
    image: np.ndarray, min_area: float, rng: np.random.Generator
) -> np.ndarray:
    height, width, _ = image.shape
    area = rng.uniform(min_area, 1)
    aspect = min(_MAX_ASPECT_RATIO, 1 / area) ** rng.uniform(-1, 1)
    crop_height = min(height, int(np.ceil(height * np.sqrt(area / aspect))))
    crop_width = min(width, int(np.ceil(width * np.sqrt(area * aspect))))
    top = rng.integers(height - crop_height + 1)
    left = rng.integers(width - crop_width + 1)
    return image[top : top + crop_height, left : left + crop_width]


def _colour_jitter(
    image: np.ndarray, strength: float, max_hue_shift: float, rng: np.random.Generator
) -> np.ndarray:
    """Jitter brightness, contrast, saturation and hue in a single affine colour transform."""
    brightness, contrast, saturation = rng.uniform(1 - strength, 1 + strength, 3)
    angle = 2 * np.pi * rng.uniform(-max_hue_shift, max_hue_shift)
    hue_matrix = (
        np.cos(angle) * _IDENTITY
        + np.sin(angle) * _HUE_ROTATION_GENERATOR
        + (1 - np.cos(angle)) / 3
    )
    saturation_matrix = (
        saturation * _IDENTITY + (1 - saturation) * _LUMA_WEIGHTS[:, None]
    )
    pixels = image.reshape(-1, 3)
    jittered = pixels @ (brightness * contrast * saturation_matrix @ hue_matrix)
    jittered += brightness * (1 - contrast) * (pixels @ _LUMA_WEIGHTS).mean()
    return np.clip(jittered, 0, 255).reshape(image.shape)


def _rotate(image: np.ndarray, angle: float) -> np.ndarray:
    """Rotate about the centre, filling out-of-bounds pixels with black."""
    size = len(image)
    centre = (size - 1) / 2
    rotation = np.array(
        [[np.cos(angle), -np.sin(angle)], [np.sin(angle), np.cos(angle)]]
    )
    source_coords = np.rint(
        np.tensordot(rotation, np.indices((size, size)) - centre, 1) + centre
    )
    in_bounds = ((source_coords >= 0) & (source_coords < size)).all(axis=0)
    rows, columns = np.clip(source_coords, 0, size - 1).astype(int)
    return image[rows, columns] * in_bounds[..., None]


def _blur(image: np.ndarray, sigma: float) -> np.ndarray:
    positions = np.arange(len(image))
    offsets = positions / sigma
    gaussian_kernel = np.where(
        offsets < 6, np.exp(-0.5 * np.minimum(offsets, 6) ** 2), 0
    )
    weights = gaussian_kernel.take(np.abs(positions[:, None] - positions))
    weights /= weights.sum(axis=1, keepdims=True)
    channels = np.ascontiguousarray(image.transpose(2, 0, 1))
    return (weights @ channels @ weights.T).transpose(1, 2, 0)
