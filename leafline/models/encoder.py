"""Image encoders: a built-in self-supervised encoder and a wrapper for ONNX models."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from leafline.domain import BATCH_SIZE, CONTRASTIVE_TEMPERATURE, SEED
from leafline.functions import tensors
from leafline.functions.augment import CONTRASTIVE
from leafline.models import network
from leafline.models.network import Weights
from leafline.models.training import Trainer, init_training_state, get_weights
from leafline.operators.images import map_images, to_image_arrays
from leafline.operators.small_tables import create_local_table
from leafline.sources.folders import Folder

PRETRAINING_EPOCHS = 5

_LEARNING_RATE = 1e-3
_EMBEDDING_FIELD = "embedding array<float>"


@dataclass(frozen=True)
class Encoder:
    """The backbone of the built-in network."""

    weights: Weights

    @staticmethod
    def prepare(image: np.ndarray) -> np.ndarray:
        """Resize an image so that even the smallest crop is at least the network's input size."""
        return tensors.to_bytes(tensors.resize(image, 2 * network.SIDE))

    @classmethod
    def pretrain(
        cls,
        images: DataFrame,
        epochs: int = PRETRAINING_EPOCHS,
        batch_size: int = BATCH_SIZE,
        temperature: float = CONTRASTIVE_TEMPERATURE,
        seed: int = SEED,
    ) -> tuple["Encoder", DataFrame]:
        """Pre-train with a contrastive loss on two augmented views per image, keyed by ``path``.

        Returns the encoder, without the projection head used only for pre-training, and a training
        history with columns ``epoch``, ``n_images`` and ``mean_loss``.
        """

        def augment(batch: pa.RecordBatch, rng: np.random.Generator) -> list[bytes]:
            return [
                b"".join(
                    CONTRASTIVE.view(image, network.SIDE, rng).tobytes()
                    for _ in range(2)
                )
                for image in to_image_arrays(batch)
            ]

        def objective(
            weights: Weights, batch: pa.RecordBatch, rng: np.random.Generator
        ) -> tuple[float, Weights]:
            pixels = np.frombuffer(b"".join(batch["views"].to_pylist()), np.uint8)
            views = pixels.reshape(-1, network.SIDE, network.SIDE, 3)
            return network.contrastive_gradients(weights, views, temperature)

        n_images = images.count()
        trainer = Trainer(
            images, "path", n_images, objective, batch_size, seed, augment=augment
        )
        layer_shapes = network.BACKBONE | network.PROJECTION
        state = init_training_state(network.init_weights(layer_shapes, seed))
        history = []
        for epoch in range(1, epochs + 1):
            state, mean_loss = trainer.epoch(state, epoch, _LEARNING_RATE)
            history.append((epoch, n_images, mean_loss))
        history_df = create_local_table(
            images.sparkSession, "epoch int, n_images long, mean_loss double", history
        )
        return (
            cls({name: get_weights(state)[name] for name in network.BACKBONE}),
            history_df,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoder":
        """Load a saved encoder from a folder."""
        return cls(Folder.at(spark, path).read_arrays("weights.npz"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the weights to a folder."""
        Folder.at(spark, path).write_arrays("weights.npz", self.weights)

    def embed(self, images: DataFrame) -> DataFrame:
        """Return the ``path`` and ``embedding`` of each image.

        Images are encoded one at a time so that identical images get bit-identical embeddings.
        """
        weights = self.weights

        def embed_image(image: np.ndarray) -> np.ndarray:
            return network.embed(weights, tensors.resize(image, network.SIDE)[None])

        return map_images(images, ["path"], _EMBEDDING_FIELD, embed_image)


@dataclass(frozen=True)
class OnnxEncoder:
    """A pre-trained ONNX model that maps one normalised 1 x 3 x 224 x 224 input to an embedding.

    Requires the ``onnxruntime`` package on the executors.
    """

    model: bytes

    @staticmethod
    def prepare(image: np.ndarray) -> np.ndarray:
        """Resize an image to the model's input size."""
        return tensors.to_bytes(tensors.resize(image, tensors.INPUT_SIDE))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "OnnxEncoder":
        """Load an ONNX model file."""
        folder, _, filename = path.rpartition("/")
        return cls(Folder.at(spark, folder or ".").read(filename))

    def embed(self, images: DataFrame) -> DataFrame:
        """Return the ``path`` and ``embedding`` of each image, using one ONNX session per task."""
        model, session_cache = self.model, []

        def embed_image(image: np.ndarray) -> tuple[np.ndarray]:
            if not session_cache:
                session_cache.append(_create_onnx_session(model))
            (session,) = session_cache
            tensor = np.ascontiguousarray(
                tensors.to_input_tensor(image)[None], np.float32
            )
            return (
                session.run(None, {session.get_inputs()[0].name: tensor})[0].ravel(),
            )

        return map_images(images, ["path"], _EMBEDDING_FIELD, embed_image)


def load_encoder(spark: SparkSession, path: str) -> Encoder | OnnxEncoder:
    """Load an ONNX encoder from an ``.onnx`` file, or a built-in encoder from a folder."""
    return (OnnxEncoder if path.endswith(".onnx") else Encoder).load(spark, path)


def _create_onnx_session(model: bytes):
    try:
        import onnxruntime
    except ImportError as error:
        raise ImportError(
            "install onnxruntime on the executors to use ONNX encoders"
        ) from error
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    return onnxruntime.InferenceSession(
        model, options, providers=["CPUExecutionProvider"]
    )
