"""Colour correction, leaf masks and features for tables of ``height``, ``width`` and ``pixels``.

Each image is a single row processed within its partition, so no operator shuffles. Each operator
passes through the ``keep`` columns and appends its output columns.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leafline.domain import SEED
from leafline.functions import colour, masks, tensors
from leafline.functions.augment import AugmentationConfig
from leafline.functions.scalars import random_key
from leafline.operators.batches import slice_batches

ImageTransform = Callable[[np.ndarray], np.ndarray]

IS_VALID_IMAGE = (
    "coalesce(height > 0 AND width > 0 AND length(pixels) = 3D * height * width, false)"
)
HUE_BINS = 12

_IMAGES_PER_BATCH = 32
_RGB = "rgb"


def map_images(
    images: DataFrame,
    keep: Sequence[str],
    output_ddl: str,
    compute: Callable[..., Sequence],
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Apply ``compute(image, *extra_columns)`` to each row to add the ``output_ddl`` columns.

    ``compute`` returns values in schema order. The new columns are null for invalid images.
    """
    new_fields = StructType.fromDDL(output_ddl)
    new_types = to_arrow_schema(new_fields).types
    nulls = [None] * len(new_types)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _IMAGES_PER_BATCH):
            rows = zip(
                to_image_arrays(batch["_image"]),
                *(batch[name].to_pylist() for name in extra_columns),
            )
            results = [
                nulls if image is None else compute(image, *args)
                for image, *args in rows
            ]
            columns = [
                *batch.select(keep).columns,
                *map(pa.array, zip(*results), new_types),
            ]
            yield pa.RecordBatch.from_arrays(columns, [*keep, *new_fields.names])

    schema = StructType([*(images.schema[name] for name in keep), *new_fields])
    image_expr = f"if({IS_VALID_IMAGE}, struct(height, width, pixels), NULL) AS _image"
    return images.selectExpr(*keep, *extra_columns, image_expr).mapInArrow(
        process_batches, schema
    )


def to_image_arrays(images: pa.Array | pa.RecordBatch) -> list[np.ndarray | None]:
    """Convert rows of ``height``, ``width`` and ``pixels`` to height x width x 3 arrays."""
    if isinstance(images, pa.RecordBatch):
        images = images.select(["height", "width", "pixels"])
    return [
        row
        and np.frombuffer(row["pixels"], np.uint8).reshape(
            row["height"], row["width"], 3
        )
        for row in images.to_pylist()
    ]


def transform(
    images: DataFrame, keep: Sequence[str], transform_fn: ImageTransform
) -> DataFrame:
    """Apply ``transform_fn`` to every image."""

    def compute(image: np.ndarray) -> tuple:
        transformed = transform_fn(image)
        return *transformed.shape[:2], transformed.tobytes()

    return map_images(images, keep, "height int, width int, pixels binary", compute)


def channel_gains(images: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Compute each image's channel means and grey-world gains."""

    def compute(image: np.ndarray) -> tuple:
        means = colour.channel_means(image)
        return *means, *colour.grey_world_gains(means)

    output_ddl = ", ".join(
        f"{stat}_{channel} double" for stat in ("mean", "gain") for channel in "bgr"
    )
    return map_images(images, keep, output_ddl, compute)


def balance_grey_world(images: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Apply grey-world white balance to ``pixels`` and add the balanced channel sums."""

    def compute(image: np.ndarray) -> tuple:
        balanced = colour.apply_grey_world(image)
        return *colour.channel_sums(balanced), balanced.tobytes()

    return map_images(
        images, keep, "sum_b long, sum_g long, sum_r long, pixels binary", compute
    )


def balance_fixed(
    images: DataFrame,
    keep: Sequence[str],
    percent: tuple[int, int, int] = colour.GROW_LIGHT_GAINS,
) -> DataFrame:
    """Apply fixed blue, green and red gains to ``pixels`` and count the clipped values."""

    def compute(image: np.ndarray) -> tuple:
        corrected, n_capped = colour.apply_fixed_gains(image, percent)
        return n_capped, corrected.tobytes()

    return map_images(images, keep, "n_capped long, pixels binary", compute)


def mask_green(images: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Compute each balanced image's excess-green ``mask`` (one byte per pixel) and statistics."""

    def compute(image: np.ndarray) -> tuple:
        green_index = colour.excess_green(colour.apply_grey_world(image))
        mask = green_index > masks.GREEN_THRESHOLD
        return green_index.mean(), np.count_nonzero(mask), mask.tobytes()

    return map_images(
        images, keep, "mean_index double, green_pixels long, mask binary", compute
    )


def mask_tissue(images: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Compute each balanced image's green, yellow and purple tissue ``mask`` and pixel counts."""

    def compute(image: np.ndarray) -> tuple:
        colour_masks = masks.tissue_masks(colour.apply_grey_world(image))
        mask = colour_masks.any(axis=0)
        return *map(np.count_nonzero, (*colour_masks, mask)), mask.tobytes()

    count_fields = ", ".join(
        f"{name}_pixels long" for name in (*masks.TISSUE_COLOURS, "leaf")
    )
    return map_images(images, keep, f"{count_fields}, mask binary", compute)


def clean_green_masks(images: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Denoise the excess-green ``mask`` by opening and closing, with pixel counts per stage."""

    def compute(image: np.ndarray) -> tuple:
        raw_mask = masks.green_mask(colour.apply_grey_world(image))
        stages = masks.morphology_stages(raw_mask)
        return *map(np.count_nonzero, (raw_mask, *stages)), stages[-1].tobytes()

    count_fields = ", ".join(
        f"{stage}_pixels long" for stage in ("raw", "eroded", "opened", "closed")
    )
    return map_images(images, keep, f"{count_fields}, mask binary", compute)


def segment(images: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Zero the background of the original ``pixels`` using the balanced image's leaf mask."""

    def compute(image: np.ndarray) -> tuple:
        mask = masks.leaf_mask(colour.apply_grey_world(image))
        return *mask.shape, np.count_nonzero(mask), (image * mask[..., None]).tobytes()

    output_ddl = "height int, width int, leaf_pixels long, pixels binary"
    return map_images(images, keep, output_ddl, compute)


def colour_features(images: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Compute per-channel mean and std, green fraction and hue histogram of each balanced image."""

    def compute(image: np.ndarray) -> tuple:
        balanced = colour.apply_grey_world(image)
        rgb = colour.split_channels(balanced)[::-1].reshape(3, -1)
        hue_histogram = colour.normalised_histogram(
            colour.to_hsv(balanced)[0], colour.HUE_STEPS, HUE_BINS
        )
        return (
            *rgb.mean(axis=1),
            *rgb.std(axis=1),
            masks.green_mask(balanced).mean(),
            hue_histogram,
        )

    stat_fields = ", ".join(
        f"{stat}_{channel} double" for stat in ("mean", "std") for channel in _RGB
    )
    output_ddl = f"{stat_fields}, leaf_share double, hue_histogram array<double>"
    return map_images(images, keep, output_ddl, compute)


def extract_leaf_features(images: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Extract colour ``features`` for a classifier from the pixels that ``segment`` keeps."""

    def compute(image: np.ndarray) -> tuple:
        mask = masks.leaf_mask(colour.apply_grey_world(image)) & image.any(axis=2)
        leaf_pixels = image[mask] if mask.any() else np.zeros((1, 3), np.uint8)
        hue, saturation, value = colour.to_hsv(leaf_pixels)
        feature_groups = (
            [mask.mean()],
            leaf_pixels.mean(axis=0),
            leaf_pixels.std(axis=0),
            np.sqrt(colour.normalised_histogram(hue, colour.HUE_STEPS, 18)),
            np.sqrt(colour.normalised_histogram(saturation, 256, 8)),
            np.sqrt(colour.normalised_histogram(value, 256, 8)),
        )
        return (np.concatenate(feature_groups),)

    return map_images(images, keep, "features array<double>", compute)


def build_input_tensors(
    images: DataFrame,
    keep: Sequence[str],
    side: int = tensors.INPUT_SIDE,
    whole: bool = True,
) -> DataFrame:
    """Build the network's input tensors, with one row per image and ``channel`` in RGB order.

    Each row has the channel's ``mean``, ``std`` and ``centre`` value. If ``whole`` is true, it
    also has all the channel's ``values`` in row-major order.
    """

    def compute(image: np.ndarray) -> tuple:
        channels = []
        for name, plane in zip(_RGB, tensors.to_input_tensor(image, side)):
            stats = (name, plane.mean(), plane.std(), plane[side // 2, side // 2])
            channels.append((*stats, plane.ravel()) if whole else stats)
        return (channels,)

    fields = "channel string, mean double, std double, centre double"
    output_ddl = (
        f"channels array<struct<{fields}{', values array<double>' if whole else ''}>>"
    )
    return map_images(images, keep, output_ddl, compute).selectExpr(
        *keep, "inline(channels)"
    )


def generate_random_views(
    images: DataFrame,
    keep: Sequence[str],
    augmentation: AugmentationConfig,
    side: int,
    seed: int = SEED,
) -> DataFrame:
    """Randomly augment each image, seeded by the ``keep`` columns so retries are deterministic."""

    def compute(image: np.ndarray, row_seed: int) -> tuple:
        view = augmentation.view(image, side, np.random.default_rng(row_seed % 2**64))
        return side, side, view.tobytes()

    seeded = images.selectExpr("*", f"{random_key(', '.join(keep), seed)} AS _draw")
    return map_images(
        seeded, keep, "height int, width int, pixels binary", compute, ["_draw"]
    )


def explode_pixels(images: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per pixel with ``row``, ``column``, ``blue``, ``green`` and ``red``."""

    def pack_pixels(image: np.ndarray) -> tuple:
        blue, green, red = colour.split_channels(image)
        return ((blue | green << 8 | red << 16).ravel(),)

    return (
        map_images(images, [*keep, "width"], "packed array<int>", pack_pixels)
        .selectExpr(*keep, "width", "posexplode(packed) AS (position, pixel)")
        .selectExpr(
            *keep,
            "int(position DIV width) AS `row`",
            "position % width AS `column`",
            "pixel & 255 AS blue",
            "shiftright(pixel, 8) & 255 AS green",
            "shiftright(pixel, 16) AS red",
        )
    )
