"""Health classifiers trained on frozen embeddings (with optional sensor data) or leaf colours."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from leafline.domain import GROWING_CONDITIONS, N_CLASSES
from leafline.functions.scalars import double, exprs
from leafline.functions.scores import argmax, is_valid_class_id
from leafline.functions.sensors import breach, valid_or_null
from leafline.models.softmax import SoftmaxClassifier
from leafline.operators.evaluation import compute_accuracy_by_split
from leafline.operators.images import IS_VALID_IMAGE, extract_leaf_features
from leafline.operators.points import Points
from leafline.operators.scaling import PrincipalComponents
from leafline.sources.folders import Folder
from leafline.workspace import checkpoint

FUSED_SENSORS = (*GROWING_CONDITIONS, "moisture")

_N_COMPONENTS = 32
_COLOUR_REG_PARAM = 0.01


@dataclass(frozen=True)
class EmbeddingClassifier:
    """Softmax regression on an embedding's principal components.

    If ``sensor_means`` is non-empty, the features also include those sensors' readings and their
    threshold breaches. Invalid readings are imputed with the mean.
    """

    components: PrincipalComponents
    sensor_means: dict[str, float]
    classifier: SoftmaxClassifier

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        label_col: str,
        penalties: Sequence[float],
        with_sensors: bool = False,
    ) -> "EmbeddingClassifier":
        """Fit one model per L2 penalty on the 'train' split; return the most accurate on 'val'."""
        train_df = df.filter("split = 'train'")
        sensor_means = {}
        if with_sensors:
            mean_exprs = (
                f"coalesce(avg({valid_or_null(name)}), 0) AS {name}"
                for name in FUSED_SENSORS
            )
            sensor_means = train_df.agg(*exprs(*mean_exprs)).first().asDict()
        components = PrincipalComponents.fit(Points(train_df), _N_COMPONENTS)
        base_model = cls(components, sensor_means, SoftmaxClassifier(N_CLASSES, None))

        examples = checkpoint(
            base_model._features(train_df).select(label_col, "features")
        )
        classifiers = (
            SoftmaxClassifier.fit(examples, label_col, N_CLASSES, penalty)
            for penalty in penalties
        )
        candidates = [
            replace(base_model, classifier=classifier) for classifier in classifiers
        ]

        def compute_val_accuracy(candidate: "EmbeddingClassifier") -> float:
            predictions = candidate.predict(df.filter("split = 'val'"))
            return compute_accuracy_by_split(
                predictions, label_col, "predicted_class"
            ).get("val_accuracy", 0)

        return (
            max(candidates, key=compute_val_accuracy)
            if len(candidates) > 1
            else candidates[0]
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "EmbeddingClassifier":
        """Load a saved classifier from a folder."""
        folder = Folder.at(spark, path)
        components = PrincipalComponents.from_arrays(
            folder.read_arrays("components.npz")
        )
        sensor_means = folder.read_json("sensors.json")
        return cls(components, sensor_means, SoftmaxClassifier.load(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier and its preprocessing parameters to a folder."""
        folder = Folder.at(spark, path)
        folder.write_arrays("components.npz", self.components.to_arrays())
        folder.write_json("sensors.json", self.sensor_means)
        self.classifier.save(spark, path)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``probs`` (the seven class probabilities) and ``predicted_class``."""
        scored_df = self.classifier.predict(self._features(df))
        return scored_df.selectExpr("*", f"{argmax('probs')} AS predicted_class")

    def _features(self, df: DataFrame) -> DataFrame:
        # A constant feature keeps the vector non-empty when PCA was fitted on a single image.
        extra_features = ["1D"]
        if self.sensor_means:
            extra_features += [
                f"coalesce({valid_or_null(name)}, {double(mean)})"
                for name, mean in self.sensor_means.items()
            ]
            extra_features += map(breach, range(N_CLASSES))
        pca_df = Points(df).mapped(self.components).transformed("features")
        all_features = expr(f"concat(features, array({', '.join(extra_features)}))")
        return pca_df.withColumn("features", all_features)


@dataclass(frozen=True)
class LeafColourClassifier:
    """Softmax regression on a frame's leaf colour features."""

    classifier: SoftmaxClassifier

    @classmethod
    def fit(cls, frames: DataFrame) -> "LeafColourClassifier":
        """Fit on frames with a valid image and ``health_class``, deduplicated by ``frame_id``."""
        labelled_df = frames.filter(is_valid_class_id("health_class")).filter(
            IS_VALID_IMAGE
        )
        features_df = extract_leaf_features(labelled_df, ["frame_id", "health_class"])
        examples = checkpoint(features_df.dropDuplicates(["frame_id"]))
        return cls(
            SoftmaxClassifier.fit(
                examples, "health_class", N_CLASSES, _COLOUR_REG_PARAM
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LeafColourClassifier":
        """Load a saved classifier from a folder."""
        return cls(SoftmaxClassifier.load(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to a folder."""
        self.classifier.save(spark, path)

    def score_frames(self, frames: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return each frame's seven class probabilities as ``probs``, null for invalid frames."""
        model = self.classifier.model
        zero_vector = f"array_repeat(0D, {model.numFeatures if model else 0})"
        features_df = extract_leaf_features(frames, keep_cols).selectExpr(
            *keep_cols,
            "features IS NOT NULL AS is_usable",
            f"coalesce(features, {zero_vector}) AS features",
        )
        scored_df = self.classifier.predict(features_df)
        return scored_df.selectExpr(*keep_cols, "if(is_usable, probs, NULL) AS probs")
