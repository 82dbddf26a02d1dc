"""Data-parallel training with local optimiser steps and parameter averaging.

Each epoch hash-partitions the rows by key into a configured number of shards. One task per shard
runs the optimiser over its mini-batches, and Spark averages the results. The shard count does not
depend on the input size, and results do not depend on the core count or input partitioning. Tasks
are deterministic, so a retry produces exactly the same result.
"""

import math
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from leafline.domain import BATCH_SIZE, SEED
from leafline.functions.scalars import random_key
from leafline.models.network import Weights
from leafline.operators.batches import rebatch, limit_arrow_batch_size, tree_aggregate
from leafline.session import overridden
from leafline.workspace import cached

SHARDS_SETTING = "spark.leafline.trainingShards"
_DEFAULT_SHARDS = 4
_FAST, _SLOW = 0.9, 0.999
# A moment this small doesn't affect the weights and can't become subnormal within this many steps.
_FADED, _STEPS_PER_CLEARING = 1e-27, 64
# Image rows are far too wide for the default cache batch size.
_IMAGE_CACHE_CONF = {"spark.sql.inMemoryColumnarStorage.batchSize": "128"}

# Computes the loss and gradients of one mini-batch.
ObjectiveFn = Callable[
    [Weights, pa.RecordBatch, np.random.Generator], tuple[float, Weights]
]
# Returns the augmented views of each row in a mini-batch as bytes. Independent of the weights.
AugmentFn = Callable[[pa.RecordBatch, np.random.Generator], list[bytes]]
# Maps each layer to a stacked array of its weights and Adam's first and second moments,
# paired with the layer's step count.
TrainingState = dict[str, tuple[np.ndarray, float]]


def init_training_state(weights: Weights) -> TrainingState:
    """Create the initial training state, with moments and step counts set to zero."""
    return {name: (np.stack([w, 0 * w, 0 * w]), 0.0) for name, w in weights.items()}


def get_weights(state: TrainingState) -> Weights:
    """Return the current weights from a training state."""
    return {name: stack[0] for name, (stack, _) in state.items()}


@dataclass(frozen=True)
class Trainer:
    """Trains on ``rows``, which are read once per epoch and should be checkpointed.

    The shard count, set by ``SHARDS_SETTING``, is a hyperparameter like the batch size.
    Shards larger than ``max_shard_rows`` would diverge too much to be averaged, so larger epochs
    are split into several averaging rounds, identified by the ``_lot`` column.

    If ``augment`` is set, the objective receives ``views`` instead of the input columns. All rounds
    are augmented in parallel, so augmentation can use more cores than there are shards.
    """

    rows: DataFrame
    identity: str
    n_rows: int
    objective: ObjectiveFn
    batch_size: int = BATCH_SIZE
    seed: int = SEED
    max_shard_rows: int = 16_384
    augment: AugmentFn | None = None

    def epoch(
        self,
        state: TrainingState,
        epoch: int,
        learning_rate: float,
        frozen: Collection[str] = (),
    ) -> tuple[TrainingState, float]:
        """Train for one epoch and return the updated state and the mean batch loss."""
        n_shards = int(
            self.rows.sparkSession.conf.get(SHARDS_SETTING, str(_DEFAULT_SHARDS))
        )
        n_rounds = math.ceil(self.n_rows / (n_shards * self.max_shard_rows))
        # Averaging increases the effective batch size, so scale up the learning rate.
        scaled_rate = learning_rate * math.sqrt(n_shards)

        total_batches, total_loss = 0, 0.0
        with limit_arrow_batch_size(self.rows.sparkSession), self._lots(
            epoch, n_rounds, n_shards
        ) as round_dfs:
            for round_df in round_dfs:
                train_shard = _make_shard_trainer(
                    self.objective, state, self.batch_size, scaled_rate, frozen
                )
                if result := tree_aggregate(round_df, n_shards, train_shard):
                    n_batches, loss, weighted_state = result
                    state = _scale_state(weighted_state, 1 / n_batches)
                    total_batches, total_loss = (
                        total_batches + n_batches,
                        total_loss + loss,
                    )
        return state, total_loss / max(total_batches, 1)

    @contextmanager
    def _lots(
        self, epoch: int, n_rounds: int, n_shards: int
    ) -> Iterator[list[DataFrame]]:
        """Split the rows into averaging rounds in one pass. Each shard is a sorted partition."""
        if not n_rounds:
            yield []
            return
        shuffle_key = random_key(f"{epoch}, {self.identity}", self.seed)
        shard_expr = f"int(pmod(xxhash64({shuffle_key}), {n_shards})) AS _shard"
        round_expr = f"int(pmod({shuffle_key}, {n_rounds})) AS _lot"
        sharded_df = (
            self.rows.selectExpr("*", f"{shuffle_key} AS _draw", shard_expr, round_expr)
            .repartitionById(n_rounds * n_shards, expr(f"_lot * {n_shards} + _shard"))
            .sortWithinPartitions("_draw")
        )
        if self.augment:
            augment_batches = partial(_with_views, self.augment, self.batch_size)
            sharded_df = sharded_df.mapInArrow(
                augment_batches, "_draw long, _lot int, views binary"
            )
        if n_rounds == 1:
            yield [sharded_df.drop("_lot")]
            return
        # Cached batches are pruned on ``_lot``, so each round decodes only its own batches.
        with overridden(self.rows.sparkSession, _IMAGE_CACHE_CONF), cached(sharded_df):
            yield [
                sharded_df.filter(f"_lot = {round_id}").drop("_lot")
                for round_id in range(n_rounds)
            ]


def _mini_batches(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[tuple[pa.RecordBatch, np.random.Generator]]:
    """Yield a shard's mini-batches, each with an RNG seeded only by its first row."""
    for batch in rebatch(batches, batch_size):
        yield batch, np.random.default_rng(batch["_draw"][0].as_py() % 2**64)


def _with_views(
    augment: AugmentFn, batch_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, rng in _mini_batches(batches, batch_size):
        yield batch.select(["_draw", "_lot"]).append_column(
            "views", pa.array(augment(batch, rng))
        )


def _make_shard_trainer(
    objective: ObjectiveFn,
    initial_state: TrainingState,
    batch_size: int,
    learning_rate: float,
    frozen: Collection[str],
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[int, float, TrainingState]]]:
    """Build a per-shard trainer that yields its batch count, total loss and count-weighted state."""

    def train_shard(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, float, TrainingState]]:
        state, losses = _scale_state(initial_state, 1), []
        for batch, rng in _mini_batches(batches, batch_size):
            loss, gradients = objective(get_weights(state), batch, rng)
            _adam_step(
                state,
                {n: g for n, g in gradients.items() if n not in frozen},
                learning_rate,
            )
            if len(losses) % _STEPS_PER_CLEARING == 0:
                _zero_tiny_moments(state)
            losses.append(loss)
        if losses:
            yield len(losses), sum(losses), _scale_state(state, len(losses))

    return train_shard


def _adam_step(state: TrainingState, gradients: Weights, learning_rate: float) -> None:
    """Apply one Adam update (Kingma and Ba, 2015), clipping gradients to a global norm of 1.

    Updates ``state`` in place and overwrites ``gradients``.
    """
    global_norm = math.sqrt(
        sum(float(np.vdot(grad, grad)) for grad in gradients.values())
    )
    for name, grad in gradients.items():
        stack, steps = state[name] = state[name][0], state[name][1] + 1
        weights, first_moment, second_moment = stack
        if global_norm > 1:
            grad /= global_norm
        buffer = np.square(grad)
        _update_moving_average(second_moment, buffer, 1 - _SLOW)
        _update_moving_average(first_moment, grad, 1 - _FAST)
        bias_correction = math.sqrt(1 - _SLOW**steps) / (1 - _FAST**steps)
        update = np.multiply(first_moment, learning_rate * bias_correction, out=grad)
        denom = np.sqrt(second_moment, out=buffer)
        denom += 1e-8
        update /= denom
        weights -= update


def _update_moving_average(
    average: np.ndarray, value: np.ndarray, alpha: float
) -> None:
    """Update an exponential moving average in place, overwriting ``value``."""
    value -= average
    value *= alpha
    average += value


def _zero_tiny_moments(state: TrainingState) -> None:
    """Flush the near-zero first moments of inactive units to zero.

    Otherwise they decay to subnormal values and stay there, which is very slow on many CPUs.
    """
    for (_, first_moment, _), _ in state.values():
        first_moment[np.abs(first_moment) < _FADED] = 0


def _scale_state(state: TrainingState, factor: float) -> TrainingState:
    return {
        name: (stack * factor, steps * factor) for name, (stack, steps) in state.items()
    }
