"""Health classifiers trained on the stored embeddings."""

from pyspark.sql import DataFrame, SparkSession

from leafline.functions.scores import is_valid_class_id
from leafline.models.heads import FUSED_SENSORS, EmbeddingClassifier
from leafline.operators.diagnosis import with_recent_reading
from leafline.operators.evaluation import compute_accuracy_by_split
from leafline.operators.splits import split_train_test, split_train_val_test
from leafline.plans.clusters.inputs import (
    IS_VALID_EMBEDDING,
    read_reviewed_clusters,
    read_valid_embeddings,
)
from leafline.sources.folders import write_report
from leafline.sources.tables import read_table
from leafline.workspace import checkpoint, resolve_output_folder


def train_fusion_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a plant health classifier on image embeddings and sensor readings at capture time.

    Saves the ``model`` with its preprocessing and writes an ``accuracy`` report.
    """
    images = read_table(spark, data_dir, "leaf_embeddings")
    labelled = images.filter(is_valid_class_id("health_class")).filter(
        IS_VALID_EMBEDDING
    )
    # Match readings and assign splits on a narrow projection, then join the embeddings back.
    captures = checkpoint(
        labelled.select("image_path", "health_class", "tray_id", "ts")
    )
    readings = read_table(spark, data_dir, "sensor_readings")
    with_readings = checkpoint(
        with_recent_reading(captures, "image_path", readings, FUSED_SENSORS)
    )
    splits = split_train_test(with_readings, "health_class", "image_path")
    dataset = checkpoint(
        splits.join(labelled.select("image_path", "embedding"), "image_path")
    )

    model = EmbeddingClassifier.fit(
        dataset, "health_class", penalties=[0.02], with_sensors=True
    )
    columns = [
        "image_path",
        "health_class",
        "reading_id",
        "split",
        "probs",
        "predicted_class",
    ]
    return _publish_predictions(
        model,
        dataset,
        columns,
        "health_class",
        resolve_output_folder(spark, output_dir),
    )


def train_on_pseudo_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a health head on frozen embeddings and cluster pseudo-labels, without manual labels.

    The labels are noisy, so the regularisation strength is tuned on the validation split. Saves
    the best ``model`` and writes an ``accuracy`` report.
    """
    embeddings = read_valid_embeddings(spark, data_dir).rows
    clusters = read_reviewed_clusters(spark, data_dir).withColumnRenamed(
        "cluster_id", "pseudo_label"
    )
    valid_clusters = clusters.filter(is_valid_class_id("pseudo_label"))
    labels = checkpoint(valid_clusters.join(embeddings, "image_path", "left_semi"))
    splits = split_train_val_test(labels, "pseudo_label", "image_path")
    dataset = checkpoint(splits.join(embeddings, "image_path"))

    model = EmbeddingClassifier.fit(dataset, "pseudo_label", penalties=[0.3, 0.03])
    columns = ["image_path", "pseudo_label", "split", "predicted_class"]
    return _publish_predictions(
        model,
        dataset,
        columns,
        "pseudo_label",
        resolve_output_folder(spark, output_dir),
    )


def _publish_predictions(
    model: EmbeddingClassifier,
    dataset: DataFrame,
    columns: list[str],
    label_col: str,
    output_dir: str,
) -> DataFrame:
    spark = dataset.sparkSession
    model.save(spark, f"{output_dir}/model")
    predictions = checkpoint(model.predict(dataset).select(*columns))
    write_report(
        spark,
        output_dir,
        "accuracy",
        compute_accuracy_by_split(predictions, label_col, "predicted_class"),
    )
    return predictions
