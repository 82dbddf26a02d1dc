"""Jobs for white-balancing, segmenting and normalising frames captured under purple grow light.

Duplicate frames are detected by ID alone, so pixel data is shuffled only for the duplicates.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from leafline.operators import images
from leafline.operators.repeats import deduplicate_by_key
from leafline.sources.tables import read_table, write_table
from leafline.workspace import resolve_output_folder

_Operator = Callable[[DataFrame, Sequence[str]], DataFrame]

_TRAY_TIME_COLUMNS = ("tray_id", "ts")
_SIZE_COLUMNS = ("height", "width")


def frame_channel_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each frame's colour cast as channel means and grey-world gains."""
    return _apply_to_frames(spark, data_dir, images.channel_gains, "tray_id")


def grey_world_balance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply grey-world white balance with per-frame gains and write ``balanced_frames``."""
    balanced = _apply_to_frames(
        spark, data_dir, images.balance_grey_world, *_TRAY_TIME_COLUMNS, *_SIZE_COLUMNS
    )
    stored = write_table(
        balanced, f"{resolve_output_folder(spark, output_dir)}/balanced_frames"
    )
    return _replace_with_md5(stored.drop(*_TRAY_TIME_COLUMNS), "pixels")


def fixed_gain_balance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the fixed grow-light gains to every frame and write ``corrected_frames``."""
    corrected = _apply_to_frames(
        spark, data_dir, images.balance_fixed, *_TRAY_TIME_COLUMNS, *_SIZE_COLUMNS
    )
    stored = write_table(
        corrected, f"{resolve_output_folder(spark, output_dir)}/corrected_frames"
    )
    return _replace_with_md5(stored.drop(*_TRAY_TIME_COLUMNS), "pixels")


def excess_green_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a green-pixel mask for each white-balanced frame using the excess-green index."""
    return _compute_mask_stats(spark, data_dir, images.mask_green)


def hsv_leaf_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an HSV mask of green, yellow and purple tissue for each white-balanced frame."""
    return _compute_mask_stats(spark, data_dir, images.mask_tissue)


def clean_leaf_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denoise the green masks, fill their holes and report the effect of each pass."""
    return _compute_mask_stats(spark, data_dir, images.clean_green_masks)


def segment_leaves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Segment the leaves in every frame and set the background to black.

    Writes ``masked_frames``. Frames with invalid dimensions or pixels go to ``unusable_frames``.
    """
    output = resolve_output_folder(spark, output_dir)
    invalid_frames = read_table(spark, data_dir, "camera_frames").filter(
        f"NOT {images.IS_VALID_IMAGE}"
    )
    invalid_frames.dropDuplicates(["frame_id"]).write.parquet(
        f"{output}/unusable_frames"
    )
    masked = _apply_to_frames(spark, data_dir, images.segment, *_TRAY_TIME_COLUMNS)
    stored = write_table(masked, f"{output}/masked_frames")
    return stored.selectExpr("frame_id", "leaf_pixels", "md5(pixels) AS masked_md5")


def image_colour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract colour features from every frame without using a neural network."""
    return _apply_to_frames(spark, data_dir, images.colour_features)


def model_input_tensors(
    spark: SparkSession, data_dir: str, whole: bool = False
) -> DataFrame:
    """Resize every frame to 224x224 and normalise its channels for use as model input.

    Returns per-channel statistics, plus each channel's 50,176 ``values`` if ``whole`` is set.
    """
    return images.build_input_tensors(
        _read_valid_frames(spark, data_dir), ["frame_id"], whole=whole
    )


def _read_valid_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = deduplicate_by_key(
        read_table(spark, data_dir, "camera_frames"), "frame_id"
    )
    return frames.filter(images.IS_VALID_IMAGE)


def _apply_to_frames(
    spark: SparkSession, data_dir: str, operator: _Operator, *keep_columns: str
) -> DataFrame:
    return operator(_read_valid_frames(spark, data_dir), ["frame_id", *keep_columns])


def _compute_mask_stats(
    spark: SparkSession, data_dir: str, operator: _Operator
) -> DataFrame:
    return _replace_with_md5(_apply_to_frames(spark, data_dir, operator), "mask")


def _replace_with_md5(df: DataFrame, column: str) -> DataFrame:
    return df.selectExpr(f"* EXCEPT ({column})", f"md5({column}) AS {column}_md5")
