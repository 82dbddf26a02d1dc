"""Tests for the NumPy kernels that run inside Spark tasks. No Spark session is needed."""

import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leafline.functions import (
    augment,
    centres,
    colour,
    geometry,
    masks,
    normal,
    tensors,
)
from leafline.functions.png import decode_png
from leafline.models import network
from tests import brute_force

PIXEL_FORMATS = [
    *((0, depth) for depth in (1, 2, 4, 8, 16)),
    *((3, depth) for depth in (1, 2, 4, 8)),
    *itertools.product((2, 4, 6), (8, 16)),
]
IMAGE_SIDE_LENGTHS = st.integers(1, 11)
quick_settings = settings(max_examples=25, deadline=None, database=None)


@pytest.mark.parametrize(("kind", "depth"), PIXEL_FORMATS)
@quick_settings
@given(height=IMAGE_SIDE_LENGTHS, width=IMAGE_SIDE_LENGTHS, interlaced=st.booleans())
def test_png_round_trips_in_every_pixel_format(kind, depth, height, width, interlaced):
    rng = np.random.default_rng([height, width])
    samples = rng.integers(
        0, 2**depth, (height, width, {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}[kind])
    )
    palette = rng.integers(0, 256, (256 if kind == 3 else 0, 3), dtype=np.uint8)
    levels = samples >> 8 if depth == 16 else samples * 255 // (2**depth - 1)
    if kind == 3:
        rgb = palette[samples[..., 0]]
    else:
        rgb = levels[..., :3] if kind in (2, 6) else levels[..., [0, 0, 0]]
    content = brute_force.encode_png(
        samples, kind, depth, interlaced, palette.tobytes()
    )
    assert np.array_equal(decode_png(content), rgb[..., ::-1])


def test_truncated_or_corrupt_png_is_rejected():
    content = brute_force.encode_png(np.arange(36).reshape(3, 4, 3))
    for offset in range(len(content)):
        # Simulate corruption by truncating the file or flipping one bit at this offset.
        flipped = (
            content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]
        )
        for corrupt_content in (content[:offset], flipped):
            with pytest.raises(ValueError):
                decode_png(corrupt_content)


def test_hsv_conversion_matches_exact_reference():
    levels = (0, 1, 2, 29, 30, 60, 61, 120, 127, 128, 180, 254, 255)
    pixels = list(itertools.product(levels, repeat=3))
    converted = np.stack(colour.to_hsv(np.array([pixels], np.uint8)), axis=-1)[0]
    assert converted.tolist() == [
        list(brute_force.bgr_to_hsv(*pixel)) for pixel in pixels
    ]


def test_fixed_gains_use_exact_decimal_arithmetic():
    image = np.array([[[196, 180, 175], [197, 20, 176]]], np.uint8)
    corrected, n_clipped = colour.apply_fixed_gains(image, colour.GROW_LIGHT_GAINS)
    assert (corrected.tolist(), n_clipped) == ([[[254, 63, 253], [255, 7, 255]]], 2)


@quick_settings
@given(
    height=IMAGE_SIDE_LENGTHS,
    width=IMAGE_SIDE_LENGTHS,
    density=st.sampled_from([0.05, 0.5, 0.95]),
)
def test_morphology_ignores_out_of_bounds_pixels(height, width, density):
    mask = np.random.default_rng([height, width]).random((height, width)) < density
    for kernel, reducer in ((masks.erode, all), (masks.dilate, any)):
        expected = brute_force.apply_morphology(
            mask.ravel().tolist(), height, width, reducer
        )
        assert kernel(mask).ravel().tolist() == expected


@pytest.mark.parametrize("size", [1, 3, 224, 320, 500])
def test_resampling_weights_for_upsampling_and_downsampling(size):
    assert np.allclose(
        tensors.resampling_weights(size, 224),
        brute_force.build_resampling_matrix(size, 224),
    )


@quick_settings
@given(st.lists(st.integers(-5, 5).map(lambda n: n / 10), min_size=1, max_size=30))
def test_normal_scores_match_reference_with_ties(values):
    knots = brute_force.compute_knots(values)
    query_points = np.arange(-12, 13) / 20
    expected = [brute_force.normal_score(point, knots) for point in query_points]
    assert np.allclose(normal.to_scores(query_points, knots), expected)


def test_normal_scores_round_trip():
    values = np.random.default_rng(0).lognormal(size=3000)
    knots = brute_force.compute_knots(values)
    assert np.allclose(
        normal.from_scores(normal.to_scores(values, knots), knots), values, rtol=1e-3
    )


@pytest.mark.parametrize("recipe", [augment.CONTRASTIVE, augment.SUPERVISED])
@pytest.mark.parametrize("shape", [(1, 3, 3), (40, 30, 3)])
def test_augmented_views_are_deterministic_per_seed(recipe, shape):
    image = np.random.default_rng(0).integers(0, 256, shape, dtype=np.uint8)
    view, same_seed_view, other_seed_view = (
        recipe.view(image, 32, np.random.default_rng(seed)) for seed in (1, 1, 2)
    )
    assert (view.shape, view.dtype) == ((32, 32, 3), np.uint8)
    assert np.array_equal(view, same_seed_view) and not np.array_equal(
        view, other_seed_view
    )


def test_zero_strength_augmentation_returns_original_or_flipped_image():
    image = np.random.default_rng(0).integers(0, 256, (32, 32, 3), dtype=np.uint8)
    view = augment.AugmentationConfig(1, 0, hue_turns=0).view(
        image, 32, np.random.default_rng(0)
    )
    assert np.array_equal(view, image) or np.array_equal(view, image[:, ::-1])


def test_self_distance_is_zero_and_near_ties_resolve_to_lowest_index():
    vectors = np.random.default_rng(0).normal(size=(5, 576))
    assert not geometry.distances(vectors, vectors).diagonal().any()
    assert geometry.find_nearest(np.array([[2, 1 + 5e-10, 1], [2, 1 + 5e-9, 1]]))[
        0
    ].tolist() == [1, 2]


def test_sketch_preserves_weight_mean_and_outliers():
    points = np.vstack([np.ones((999, 4)), np.full((1, 4), 50.0)])
    sketch_points, weights = centres.merge_sketches(
        [(points, np.ones(1000))], k=7, seed=0
    )
    assert sorted(zip(sketch_points[:, 0], weights)) == [(1, 999), (50, 1)]


@pytest.mark.parametrize(
    ("heads", "objective"),
    [
        (
            network.PROJECTION,
            lambda weights, batch: network.contrastive_gradients(weights, batch, 0.5),
        ),
        (
            network.health_head_shapes(3),
            lambda weights, batch: network.health_gradients(
                weights, batch, np.arange(6) % 3
            ),
        ),
    ],
)
def test_network_gradients_match_finite_differences(heads, objective):
    rng = np.random.default_rng(0)
    batch = rng.integers(0, 256, (6, network.SIDE, network.SIDE, 3))
    initial_weights = network.init_weights({**network.BACKBONE, **heads}, 0)
    weights = {name: matrix.astype(float) for name, matrix in initial_weights.items()}
    _, gradients = objective(weights, batch)
    for name, matrix in weights.items():
        delta = 1e-8 * rng.normal(size=matrix.shape)
        loss_plus, loss_minus = (
            objective(weights | {name: matrix + step}, batch)[0]
            for step in (delta, -delta)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradients[name] * delta).sum(), rel=1e-3, abs=0
        )
