"""Compare the frame jobs with per-pixel reference implementations on edge-case frames."""

import hashlib
from fractions import Fraction
from statistics import fmean, pstdev

import numpy as np
import pytest

from leafline.plans.frames import processing
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    collect_by_key,
    collect_rows,
    read_stored_rows,
)


def md5(values) -> str:
    return hashlib.md5(np.array(values, np.uint8).tobytes()).hexdigest()


@pytest.fixture(scope="module")
def frames(odd_farm) -> list[dict]:
    """Return deduplicated valid frames, with their ``raw`` and ``balanced`` pixels as tuples."""
    valid_frames = []
    for frame in {
        row["frame_id"]: row for row in read_stored_rows(odd_farm, "camera_frames")
    }.values():
        data = frame["pixels"] or b""
        if data and len(data) == 3 * (frame["height"] or 0) * (frame["width"] or 0):
            raw = list(zip(data[::3], data[1::3], data[2::3]))
            valid_frames.append(
                {**frame, "raw": raw, "balanced": brute_force.balanced(raw)}
            )
    return valid_frames


def channel_gains(frame):
    means, gains = brute_force.compute_grey_world_gains(frame["raw"])
    return frame["tray_id"], *means, *gains


def grey_world(frame):
    sums = map(sum, zip(*frame["balanced"]))
    return frame["height"], frame["width"], *sums, md5(frame["balanced"])


def fixed_gains(frame):
    gains = [Fraction(text) for text in ("1.30", "0.35", "1.45")]
    products = [
        value * gain for pixel in frame["raw"] for value, gain in zip(pixel, gains)
    ]
    clipped = [int(min(product, 255)) for product in products]
    return (
        frame["height"],
        frame["width"],
        sum(product > 255 for product in products),
        md5(clipped),
    )


def excess_green(frame):
    exg_index = [
        255 * (2 * g - r - b) / (r + g + b + 1e-6) for b, g, r in frame["balanced"]
    ]
    mask = [brute_force.is_green(*pixel) for pixel in frame["balanced"]]
    return fmean(exg_index), sum(mask), md5(mask)


def tissue(frame):
    tissue_flags = [brute_force.classify_tissue(pixel) for pixel in frame["balanced"]]
    mask = list(map(any, tissue_flags))
    return *map(sum, zip(*tissue_flags)), sum(mask), md5(mask)


def cleaned(frame):
    stages = [[brute_force.is_green(*pixel) for pixel in frame["balanced"]]]
    for steps in ((all, all), (any, any), (any, any, all, all)):
        stages.append(
            brute_force.apply_morphology(
                stages[-1], frame["height"], frame["width"], *steps
            )
        )
    return *map(sum, stages), md5(stages[-1])


def segmented(frame):
    raw_mask = [
        brute_force.is_green(*p) or any(brute_force.classify_tissue(p))
        for p in frame["balanced"]
    ]
    mask = brute_force.apply_morphology(
        raw_mask, frame["height"], frame["width"], all, all, *[any] * 4, all, all
    )
    return sum(mask), md5(
        [pixel if is_leaf else (0, 0, 0) for pixel, is_leaf in zip(frame["raw"], mask)]
    )


def colour_features(frame):
    pixels = frame["balanced"]
    rgb = list(zip(*pixels))[::-1]
    hue_bins = [brute_force.bgr_to_hsv(*pixel)[0] // 15 for pixel in pixels]
    histogram = [hue_bins.count(bin_index) / len(pixels) for bin_index in range(12)]
    leaf_fraction = fmean(brute_force.is_green(*pixel) for pixel in pixels)
    return *map(fmean, rgb), *map(pstdev, rgb), leaf_fraction, histogram


@pytest.mark.parametrize(
    ("job", "literal"),
    [
        (processing.frame_channel_gains, channel_gains),
        (processing.grey_world_balance, grey_world),
        (processing.fixed_gain_balance, fixed_gains),
        (processing.excess_green_mask, excess_green),
        (processing.hsv_leaf_mask, tissue),
        (processing.clean_leaf_masks, cleaned),
        (processing.segment_leaves, segmented),
        (processing.image_colour_features, colour_features),
    ],
)
def test_job_matches_per_pixel_reference(spark, odd_farm, frames, job, literal):
    result_df = job(spark, odd_farm)
    expected = [
        dict(zip(result_df.columns, (frame["frame_id"], *literal(frame)), strict=True))
        for frame in frames
    ]
    assert_rows_equal(collect_rows(result_df), expected)


def test_segmentation_masks_or_quarantines_every_frame(
    spark, odd_farm, frames, tmp_path
):
    processing.segment_leaves(spark, odd_farm, str(tmp_path))
    masked = collect_by_key(spark.read.parquet(f"{tmp_path}/masked_frames"), "frame_id")
    unusable = collect_by_key(
        spark.read.parquet(f"{tmp_path}/unusable_frames"), "frame_id"
    )
    assert masked.keys() == {frame["frame_id"] for frame in frames}
    assert masked.keys() ^ unusable.keys() == {
        row["frame_id"] for row in read_stored_rows(odd_farm, "camera_frames")
    }
    assert any(
        0 < row["leaf_pixels"] < row["height"] * row["width"] for row in masked.values()
    )


def test_input_tensors_and_statistics_match_reference(spark, odd_farm, frames):
    channels = {"r": (2, 0.485, 0.229), "g": (1, 0.456, 0.224), "b": (0, 0.406, 0.225)}
    tensor_table = processing.model_input_tensors(spark, odd_farm, whole=True).toArrow()
    summary = tensor_table.drop_columns("values").to_pylist()
    assert len(summary) == 3 * len(frames)
    assert_rows_equal(
        collect_rows(processing.model_input_tensors(spark, odd_farm)), summary
    )

    frames_by_id = {frame["frame_id"]: frame for frame in frames}
    for row, values in zip(summary, tensor_table["values"]):
        frame, (channel_index, mean, std) = (
            frames_by_id[row["frame_id"]],
            channels[row["channel"]],
        )
        plane = np.array(frame["raw"])[:, channel_index].reshape(
            frame["height"], frame["width"]
        )
        row_weights, col_weights = (
            brute_force.build_resampling_matrix(size, 224) for size in plane.shape
        )
        expected = (row_weights @ plane @ col_weights.T / 255 - mean) / std
        assert np.allclose(values.values.to_numpy(), expected.ravel())
        expected_stats = expected.mean(), expected.std(), expected[112, 112]
        assert np.allclose((row["mean"], row["std"], row["centre"]), expected_stats)
