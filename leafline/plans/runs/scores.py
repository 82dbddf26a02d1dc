"""Jobs that evaluate the predictions of each run's saved model."""

from pyspark.sql import DataFrame, SparkSession

from leafline.operators import evaluation
from leafline.sources.csv_files import write_csv
from leafline.sources.tables import read_table, write_table
from leafline.workspace import checkpoint, resolve_output_folder


def class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw network scores to class probabilities and a predicted class name."""
    return evaluation.compute_probabilities(read_table(spark, data_dir, "eval_scores"))


def confusion_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each run's confusion matrix on the test set.

    Writes ``confusion_matrices`` as CSV, with one column per predicted class.
    """
    matrices = _publish_confusion_matrices(
        spark, data_dir, resolve_output_folder(spark, output_dir)
    )
    return evaluation.explode_confusion_matrices(matrices)


def evaluate_test_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each run's classification report on the test set.

    Writes the ``class_reports`` table, and ``confusion_matrices`` as CSV.
    """
    output = resolve_output_folder(spark, output_dir)
    reports = evaluation.class_report(
        _publish_confusion_matrices(spark, data_dir, output)
    )
    return write_table(reports, f"{output}/class_reports")


def accuracy_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy per split and the gap between validation and test."""
    return evaluation.compute_run_accuracies(read_table(spark, data_dir, "eval_scores"))


def multi_head_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted loss of the three network heads for every scored batch."""
    return evaluation.compute_batch_losses(read_table(spark, data_dir, "eval_scores"))


def head_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the image-and-sensor and image-only heads, showing where only one is correct."""
    return evaluation.compare_heads(read_test_predictions(spark, data_dir))


def read_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each run's predictions for its valid test images."""
    scores = read_table(spark, data_dir, "eval_scores")
    return evaluation.get_labelled_predictions(scores.filter("split = 'test'"))


def _publish_confusion_matrices(
    spark: SparkSession, data_dir: str, output: str
) -> DataFrame:
    predictions = read_test_predictions(spark, data_dir)
    matrices = checkpoint(evaluation.confusion_matrices(predictions, ["run_id"]))
    write_csv(
        evaluation.format_confusion_matrices(matrices), f"{output}/confusion_matrices"
    )
    return matrices
