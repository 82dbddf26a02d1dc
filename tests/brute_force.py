"""Brute-force reference implementations of computations that can't be expressed in SQL."""

import colorsys
import math
import struct
import zlib
from fractions import Fraction
from statistics import NormalDist, fmean

import numpy as np

from leafline.domain import GROWING_LIMITS
from tests.support import read_stored_rows

DISC_KERNEL = [(-2, 0), (2, 0), *((dy, dx) for dy in (-1, 0, 1) for dx in range(-2, 3))]


def filter_finite(values) -> list[float]:
    return [value for value in values if value is not None and math.isfinite(value)]


def compute_grey_world_gains(pixels: list[tuple]) -> tuple[list[float], list[float]]:
    means = [sum(channel) / len(pixels) for channel in zip(*pixels)]
    blue, green, red = nonzero_means = [mean + 1e-6 for mean in means]
    return means, [(blue + green + red) / 3 / mean for mean in nonzero_means]


def balanced(pixels: list[tuple]) -> list[tuple]:
    _, gains = compute_grey_world_gains(pixels)
    return [
        tuple(int(min(value * gain, 255)) for value, gain in zip(p, gains))
        for p in pixels
    ]


def bgr_to_hsv(blue: int, green: int, red: int) -> tuple[int, int, int]:
    hue, saturation, value = colorsys.rgb_to_hsv(red, green, blue)

    def round_half_up(number):
        return math.floor(Fraction(number).limit_denominator(2000) + Fraction(1, 2))

    return round_half_up(hue * 180) % 180, round_half_up(saturation * 255), value


def is_green(blue: int, green: int, red: int) -> bool:
    return 255 * (2 * green - red - blue) > 10 * (red + green + blue)


def classify_tissue(pixel: tuple) -> tuple[bool, bool, bool]:
    h, s, v = bgr_to_hsv(*pixel)
    return (
        30 <= h <= 90 and s >= 30 and v >= 30,
        20 <= h <= 35 and s >= 40 and v >= 40,
        h >= 155 and s >= 30 and v >= 50,
    )


def apply_morphology(
    mask: list[bool], height: int, width: int, *operations
) -> list[bool]:
    """Apply erosions (``all``) and dilations (``any``) to a mask in row-major order."""
    for operation in operations:
        mask = [
            operation(
                mask[(row + dy) * width + column + dx]
                for dy, dx in DISC_KERNEL
                if 0 <= row + dy < height and 0 <= column + dx < width
            )
            for row in range(height)
            for column in range(width)
        ]
    return mask


def build_resampling_matrix(size: int, new_size: int) -> np.ndarray:
    scale = size / new_size
    rows = [
        [
            max(0, 1 - abs((j + 0.5) * scale - (i + 0.5)) / max(1, scale))
            for i in range(size)
        ]
        for j in range(new_size)
    ]
    return np.array([[weight / sum(row) for weight in row] for row in rows])


def compute_knots(values) -> np.ndarray:
    values = filter_finite(values)
    return (
        np.quantile(values, np.linspace(0, 1, min(1000, len(values))))
        if values
        else np.empty(0)
    )


def normal_score(value: float | None, knots: np.ndarray) -> float | None:
    if not filter_finite([value]) or not len(knots):
        return None
    value, knots = round(value, 9), knots.round(9)
    if value <= knots[0] or value >= knots[-1]:
        cdf = float(value > knots[0])
    elif value in knots:
        cdf = fmean(np.flatnonzero(knots == value)) / (len(knots) - 1)
    else:
        low = np.flatnonzero(knots < value)[-1]
        cdf = (low + (value - knots[low]) / (knots[low + 1] - knots[low])) / (
            len(knots) - 1
        )
    return NormalDist().inv_cdf(min(max(cdf, 1e-7), 1 - 1e-7))


def make_crop_ranker(data_dir: str):
    """Return a function that ranks crops by the distance from their mean conditions to a row's."""
    samples = read_stored_rows(data_dir, "crop_samples")
    crops = sorted({sample["label"] for sample in samples} - {None, ""})
    means = np.array(
        [
            [
                fmean(filter_finite(s[name] for s in samples if s["label"] == crop))
                for name in GROWING_LIMITS
            ]
            for crop in crops
        ]
    )
    ranges = [high - low for low, high in GROWING_LIMITS.values()]

    def rank_crops(row: dict) -> list[str]:
        offsets = (means - [row[name] for name in GROWING_LIMITS]) / ranges
        return [crops[index] for index in np.linalg.norm(offsets, axis=1).argsort()]

    return rank_crops


def load_standardised_embeddings(data_dir: str) -> tuple[list[str], np.ndarray]:
    rows = [
        row
        for row in read_stored_rows(data_dir, "leaf_embeddings")
        if len(filter_finite(row["embedding"] or ()))
        == len(row["embedding"] or ())
        == 576
    ]
    vectors = np.array([row["embedding"] for row in rows])
    std = np.where(np.ptp(vectors, axis=0) > 0, vectors.std(axis=0), 1)
    return [row["image_path"] for row in rows], (vectors - vectors.mean(axis=0)) / std


def compute_distances(vectors: np.ndarray, centroids) -> np.ndarray:
    return np.stack(
        [np.linalg.norm(vectors - centroid, axis=1) for centroid in centroids], axis=1
    )


def best_kmeans_cost(vectors: np.ndarray, k: int) -> float:
    """Return the lowest within-cluster sum of squares over ten standard k-means++ runs."""
    costs = []
    for rng in map(np.random.default_rng, range(10)):
        centroids = [rng.choice(vectors)]
        while len(centroids) < k:
            weights = compute_distances(vectors, centroids).min(axis=1) ** 2
            centroids.append(rng.choice(vectors, p=weights / weights.sum()))
        for _ in range(15):
            assignments = compute_distances(vectors, centroids).argmin(axis=1)
            centroids = [
                vectors[assignments == j].mean(axis=0) for j in np.unique(assignments)
            ]
        costs.append((compute_distances(vectors, centroids).min(axis=1) ** 2).sum())
    return min(costs)


def encode_png(
    samples: np.ndarray,
    kind: int = 2,
    depth: int = 8,
    interlaced: bool = False,
    palette=b"",
) -> bytes:
    """Encode samples as a PNG whose scanlines cycle through all five filter types."""
    height, width, channels = samples.shape
    passes = [samples]
    if interlaced:
        passes = [
            samples[::8, ::8],
            samples[::8, 4::8],
            samples[4::8, ::4],
            samples[::4, 2::4],
            samples[2::4, ::2],
            samples[::2, 1::2],
            samples[1::2],
        ]
    bytes_per_pixel = max(1, channels * depth // 8)
    stream = bytearray()
    for subimage in (subimage for subimage in passes if subimage.size):
        lines = [_pack_bits(row.ravel().tolist(), depth) for row in subimage]
        for index, (line, prev_line) in enumerate(
            zip(lines, [bytes(len(lines[0])), *lines])
        ):
            filter_type = (index + width) % 5
            stream.append(filter_type)
            for value, left, up, up_left in zip(
                line,
                bytes(bytes_per_pixel) + line,
                prev_line,
                bytes(bytes_per_pixel) + prev_line,
            ):
                paeth = min(
                    (left, up, up_left), key=lambda x: abs(left + up - up_left - x)
                )
                stream.append(
                    (value - (0, left, up, (left + up) // 2, paeth)[filter_type]) % 256
                )
    compressed = zlib.compress(stream)
    chunks = [
        b"IHDR" + struct.pack(">IIBBBBB", width, height, depth, kind, 0, 0, interlaced),
        *([b"PLTE" + palette] if palette else []),
        b"IDAT" + compressed[:5],
        b"IDAT" + compressed[5:],
        b"IEND",
    ]
    framed_chunks = (
        (len(chunk) - 4).to_bytes(4) + chunk + zlib.crc32(chunk).to_bytes(4)
        for chunk in chunks
    )
    return b"\x89PNG\r\n\x1a\n" + b"".join(framed_chunks)


def _pack_bits(values: list[int], depth: int) -> bytes:
    bits = "".join(format(value, f"0{depth}b") for value in values)
    bits += "0" * (-len(bits) % 8)
    return int(bits, 2).to_bytes(len(bits) // 8)
