"""Tests for the input scans, memory use and numerical results of a training epoch."""

import numpy as np
import pytest

from leafline.models import network
from leafline.models.training import SHARDS_SETTING, Trainer, init_training_state
from leafline.session import overridden

INITIAL_STATE = init_training_state({"free": np.zeros(1, np.float32)})


def test_epoch_with_many_shards_scans_input_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def objective(weights, batch, rng):
        return batch["id"][0].as_py(), {}

    df = spark.range(100).mapInArrow(count_rows, "id long")
    _, mean_loss = Trainer(df, "id", 100, objective, 1, max_shard_rows=9).epoch(
        INITIAL_STATE, 1, 0.01
    )
    assert (rows_read.value, mean_loss) == (100, 49.5)


def test_precomputed_augmentation_matches_inline_augmentation(spark):
    def augment(batch, rng):
        return [bytes([row_id]) + rng.bytes(3) for row_id in batch["id"].to_pylist()]

    def inline_objective(weights, batch, rng):
        return max(map(sum, augment(batch, rng))), {}

    def precomputed_objective(weights, batch, rng):
        return max(map(sum, batch["views"].to_pylist())), {}

    def compute_mean_loss(objective, **options):
        trainer = Trainer(
            spark.range(200), "id", 200, objective, max_shard_rows=30, **options
        )
        return trainer.epoch(INITIAL_STATE, 1, 0.01)[1]

    expected = compute_mean_loss(inline_objective)
    for max_records in (3, 13):
        with overridden(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(max_records)}
        ):
            assert compute_mean_loss(precomputed_objective, augment=augment) == expected


def test_head_gradients_are_unchanged_with_frozen_backbone():
    weights = network.init_weights(network.BACKBONE | network.health_head_shapes(3), 0)
    batch = np.random.default_rng(0).integers(0, 256, (3, 32, 32, 3), dtype=np.uint8)
    loss, gradients = network.health_gradients(weights, batch, np.arange(3))
    head_loss, head_gradients = network.health_gradients(
        weights, batch, np.arange(3), heads_only=True
    )
    assert (
        head_loss == loss
        and head_gradients.keys() == network.health_head_shapes(3).keys()
    )
    assert all(
        np.array_equal(grad, gradients[name]) for name, grad in head_gradients.items()
    )


def test_uint8_and_float64_inputs_produce_identical_embeddings():
    weights = network.init_weights(network.BACKBONE, 0)
    batch = np.random.default_rng(0).integers(0, 256, (3, 32, 32, 3), dtype=np.uint8)[
        :, ::-1
    ]
    embeddings = network.embed(weights, batch)
    assert np.array_equal(embeddings, network.embed(weights, batch.astype(float)))


def test_inactive_unit_matches_adam_updates_without_subnormals(spark):
    def objective(weights, batch, rng):
        return 0.0, {"free": (weights["free"] == 0).astype(np.float32) * 3}

    with overridden(spark, {SHARDS_SETTING: "1"}):
        state, _ = Trainer(spark.range(1200), "id", 1200, objective, 1).epoch(
            INITIAL_STATE, 1, 0.01
        )
    (weight,), (first_moment,), _ = state["free"][0]
    steps = np.arange(1, 1201)
    m_hat = 0.1 * 0.9 ** (steps - 1) / (1 - 0.9**steps)
    v_hat = 0.001 * 0.999 ** (steps - 1) / (1 - 0.999**steps)
    assert weight == pytest.approx(-0.01 * (m_hat / np.sqrt(v_hat)).sum(), rel=1e-5)
    assert first_moment == 0


def test_wide_rows_use_bounded_arrow_batches_and_full_mini_batches(spark):
    def objective(weights, batch, rng):
        assert batch.get_total_buffer_size() < 8 << 20
        return batch.num_rows, {}

    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(config_key)
    df = spark.range(2000).selectExpr("id", "binary(rpad(string(id), 12288)) AS pixels")
    with overridden(spark, {SHARDS_SETTING: "1"}):
        _, mean_size = Trainer(df, "id", 2000, objective, 8).epoch(
            INITIAL_STATE, 1, 0.01
        )
    assert mean_size == 8 and spark.conf.get(config_key) == original_value
