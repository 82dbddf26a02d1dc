"""Supervised training, checkpointing and scoring for the plant-health network."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from leafline.domain import BATCH_SIZE, CLASS_FOLDERS, SEED
from leafline.functions import colour, masks, tensors
from leafline.models import network
from leafline.models.encoder import Encoder
from leafline.models.network import Weights
from leafline.models.training import Trainer, init_training_state, get_weights
from leafline.operators.batches import (
    slice_batches,
    limit_arrow_batch_size,
    tree_aggregate,
)
from leafline.operators.images import map_images, to_image_arrays
from leafline.operators.small_tables import create_local_table
from leafline.sources.folders import Folder
from leafline.workspace import checkpoint

HEALTH_EPOCHS = 20
FROZEN_EPOCHS = 2
MAX_CLASSES_SETTING = "spark.leafline.maxClasses"

_MAX_CLASSES = 1000
_LEARNING_RATE = 6e-3
_SCORING_BATCH_SIZE = 256


def leaf_thumbnail(image: np.ndarray) -> np.ndarray:
    """Mask out an image's background and resize it to the network's input size."""
    masked_image = image * masks.leaf_mask(colour.apply_grey_world(image))[..., None]
    return tensors.to_bytes(tensors.resize(masked_image, network.SIDE))


def count_images_per_class(labelled_df: DataFrame) -> dict[str, int]:
    """Count images per ``class_name``. The class count is capped, as each is a network output."""
    max_classes = int(
        labelled_df.sparkSession.conf.get(MAX_CLASSES_SETTING, str(_MAX_CLASSES))
    )
    class_counts = dict(
        labelled_df.groupBy("class_name").count().limit(max_classes + 1).collect()
    )
    if len(class_counts) > max_classes:
        raise ValueError(
            f"more than {max_classes} class folders; see {MAX_CLASSES_SETTING}"
        )
    return class_counts


@dataclass(frozen=True)
class HealthNetwork:
    """The network's weights and its class names, in output order."""

    class_names: Sequence[str]
    weights: Weights

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "HealthNetwork":
        """Load the latest checkpoint, which is also the best since only improvements are saved."""
        folder = Folder.at(spark, path)
        checkpoint_files = [
            name for name, _ in folder.entries() if name.endswith(".npz")
        ]
        if not checkpoint_files:
            raise FileNotFoundError(f"no checkpoint in {path}")
        arrays = folder.read_arrays(max(checkpoint_files))
        return cls(arrays.pop("class_names").tolist(), arrays)

    def save(self, spark: SparkSession, path: str, epoch: int) -> None:
        """Write a checkpoint for ``epoch`` to a model folder."""
        arrays = {"class_names": np.array(self.class_names, str), **self.weights}
        Folder.at(spark, path).write_arrays(f"epoch-{epoch:05d}.npz", arrays)

    def predict(self, thumbnails: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``probs``, the ``predicted_class`` name and ``confidence`` per leaf thumbnail."""
        class_names = self.class_names
        weights = self.weights

        def classify_image(image: np.ndarray) -> tuple:
            if not class_names:
                return [], None, None
            (probs,) = network.class_probabilities(weights, image[None])
            return probs, class_names[probs.argmax()], probs.max()

        output_fields = "probs array<double>, predicted_class string, confidence double"
        return map_images(thumbnails, keep_cols, output_fields, classify_image)

    def score_frames(self, frames: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``probs`` over the seven health classes per raw frame, null for invalid frames.

        Classes are matched by name; those not seen in training get probability 0.
        """
        class_names = list(self.class_names)
        weights = self.weights
        if not class_names or set(class_names) - set(CLASS_FOLDERS):
            raise ValueError(
                f"the network's classes aren't health classes: {class_names}"
            )

        def score_image(image: np.ndarray) -> tuple:
            (probs,) = network.class_probabilities(weights, leaf_thumbnail(image)[None])
            probs_by_class = dict(zip(class_names, probs))
            return ([probs_by_class.get(name, 0.0) for name in CLASS_FOLDERS],)

        return map_images(frames, keep_cols, "probs array<double>", score_image)

    def accuracy(self, labelled_df: DataFrame) -> float:
        """Return the accuracy on thumbnails labelled with ``class_name``, or 0 for empty input."""
        class_names = np.array(self.class_names, object)
        weights = self.weights

        def count_correct(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[int, int]]:
            for batch in slice_batches(batches, _SCORING_BATCH_SIZE):
                predicted_ids = network.class_probabilities(
                    weights, np.stack(to_image_arrays(batch))
                ).argmax(axis=1)
                labels = batch["class_name"].to_numpy(zero_copy_only=False)
                yield int(
                    np.count_nonzero(class_names[predicted_ids] == labels)
                ), batch.num_rows

        if not self.class_names:
            return 0.0
        n_partitions = labelled_df.rdd.getNumPartitions()
        with limit_arrow_batch_size(labelled_df.sparkSession):
            n_correct, n_total = tree_aggregate(
                labelled_df, n_partitions, count_correct
            ) or (0, 1)
        return n_correct / n_total


def train_network(
    examples: DataFrame,
    model_path: str,
    epochs: int = HEALTH_EPOCHS,
    batch_size: int = BATCH_SIZE,
    backbone: Encoder | None = None,
    frozen_epochs: int = 0,
    seed: int = SEED,
) -> DataFrame:
    """Train on checkpointed leaf thumbnails with ``split`` and ``class_name`` columns.

    A checkpoint is saved to ``model_path`` after the first epoch and whenever the best 'val'
    accuracy strictly improves. A pre-trained ``backbone`` is frozen for the first ``frozen_epochs``.
    The learning rate decays within each stage, so the heads converge before it is unfrozen.
    Returns the training history: ``epoch``, ``mean_loss``, ``val_accuracy`` and ``saved``.
    """
    spark = examples.sparkSession
    if any(Folder.at(spark, model_path).entries()):
        raise FileExistsError(f"the model folder isn't empty: {model_path}")
    train_df = examples.filter("split = 'train'")
    val_df = checkpoint(examples.filter("split = 'val'"))
    class_counts = count_images_per_class(train_df)
    class_to_id = {name: class_id for class_id, name in enumerate(sorted(class_counts))}

    def objective(
        weights: Weights,
        batch: pa.RecordBatch,
        rng: np.random.Generator,
        heads_only: bool = False,
    ) -> tuple[float, Weights]:
        # Augment with random flips only, because colour carries the class signal.
        y_step, x_step = rng.choice((1, -1), 2)
        labels = np.array(
            [class_to_id[name] for name in batch["class_name"].to_pylist()]
        )
        views = np.stack(to_image_arrays(batch))[:, ::y_step, ::x_step]
        return network.health_gradients(weights, views, labels, heads_only)

    full_trainer = Trainer(
        train_df, "path", sum(class_counts.values()), objective, batch_size, seed
    )
    head_trainer = replace(full_trainer, objective=partial(objective, heads_only=True))
    weights = network.init_weights(
        network.BACKBONE | network.health_head_shapes(len(class_to_id)), seed
    )
    weights |= backbone.weights if backbone else {}
    state = init_training_state(weights)
    history = []
    best_accuracy = -1.0
    for epoch in range(1, epochs + 1):
        frozen = network.BACKBONE if epoch <= frozen_epochs else ()
        stage_epochs = (
            range(1, frozen_epochs + 1)
            if frozen
            else range(frozen_epochs + 1, epochs + 1)
        )
        learning_rate = _LEARNING_RATE * (stage_epochs.stop - epoch) / len(stage_epochs)
        state, mean_loss = (head_trainer if frozen else full_trainer).epoch(
            state, epoch, learning_rate, frozen
        )
        candidate = HealthNetwork(list(class_to_id), get_weights(state))
        accuracy = candidate.accuracy(val_df)
        history.append((epoch, mean_loss, accuracy, accuracy > best_accuracy))
        if accuracy > best_accuracy:
            candidate.save(spark, model_path, epoch)
            best_accuracy = accuracy
    schema = "epoch int, mean_loss double, val_accuracy double, saved boolean"
    return create_local_table(spark, schema, history)
