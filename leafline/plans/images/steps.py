"""Pipeline steps shared by the image network jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from leafline.domain import BATCH_SIZE
from leafline.models.encoder import PRETRAINING_EPOCHS, Encoder
from leafline.models.health import HealthNetwork, count_images_per_class
from leafline.operators import evaluation
from leafline.operators.batches import limit_arrow_batch_size
from leafline.operators.images import ImageTransform
from leafline.plans.clusters.labelling import write_cluster_folders
from leafline.sources.csv_files import write_csv
from leafline.sources.file_trees import with_content, write_files
from leafline.sources.images import decode_files, quarantine_undecodable
from leafline.workspace import checkpoint, new_folder


def stage_files(files: DataFrame, folder_name: str) -> str:
    """Write a table of files to a new shared staging folder and return its path."""
    staging_dir = f"{new_folder(files.sparkSession, 'files')}/{folder_name}"
    write_files(files, staging_dir)
    return staging_dir


def decode_and_quarantine(
    files: DataFrame, transform: ImageTransform, output: str, root: str | None = None
) -> DataFrame:
    """Decode and transform the images, quarantining files that fail in ``undecodable``."""
    return quarantine_undecodable(
        decode_files(files, transform, root), f"{output}/undecodable"
    )


def pretrain(
    images: DataFrame,
    output: str,
    epochs: int = PRETRAINING_EPOCHS,
    batch_size: int = BATCH_SIZE,
) -> tuple[Encoder, DataFrame]:
    """Pre-train and save the ``encoder``, and return it with its loss curve."""
    encoder, loss_curve = Encoder.pretrain(images, epochs, batch_size)
    encoder.save(images.sparkSession, f"{output}/encoder")
    return encoder, loss_curve


def copy_to_cluster_folders(
    members: DataFrame, input_dir: str, output: str, n_clusters: int
) -> None:
    """Copy each ``file_name`` from the input folder to ``cluster_<cluster_id>``."""
    path_expr = "concat('cluster_', cluster_id, '/', file_name) AS path"
    copies = with_content(
        members.selectExpr("file_name", path_expr), input_dir, "file_name"
    )
    write_cluster_folders(copies, output, n_clusters)


def evaluate(
    model: HealthNetwork, training_curve: DataFrame, examples: DataFrame, output: str
) -> DataFrame:
    """Score the held-out images and write the training curve and test split reports."""
    held_out = examples.filter("split <> 'train'")
    scored = model.predict(held_out, ["path", "split", "class_name"]).drop("probs")
    with limit_arrow_batch_size(examples.sparkSession):
        predictions = checkpoint(scored.withColumnRenamed("class_name", "true_class"))
    reports = {"training_curve": training_curve}
    if model.class_names:
        # Include classes that appear only in the test split.
        class_names = sorted({*model.class_names, *count_images_per_class(held_out)})
        reports |= _build_test_reports(
            predictions.filter("split = 'test'"), class_names
        )
    for name, report in reports.items():
        # Reports are small (one row per epoch or class), so coalesce each to a single file.
        write_csv(report.coalesce(1), f"{output}/{name}")
    return predictions


def _build_test_reports(
    predictions: DataFrame, class_names: list[str]
) -> dict[str, DataFrame]:
    class_indices = {
        column: array_position(lit(class_names), col(column)).cast("int") - 1
        for column in ("true_class", "predicted_class")
    }
    encoded = predictions.withColumns(class_indices)
    matrix = checkpoint(evaluation.confusion_matrices(encoded, [], len(class_names)))
    report = evaluation.class_report(matrix, class_names)
    per_class = report.filter(col("item").isin(class_names))
    return {
        "confusion_matrix": evaluation.format_confusion_matrices(matrix, class_names),
        "class_report": report,
        "class_accuracy": per_class.selectExpr(
            "item AS class_name", "recall AS accuracy"
        ),
    }
