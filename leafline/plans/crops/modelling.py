"""Jobs for crop model training, prediction, setpoint recommendation and feature importance."""

from pyspark.sql import DataFrame, SparkSession

from leafline.domain import GROWING_CONDITIONS, CROP_TARGET
from leafline.functions.sensors import valid_or_null
from leafline.models.crop import CropClassifier
from leafline.operators.batches import ensure_parallelism
from leafline.operators.columns import Roles
from leafline.operators.evaluation import compute_accuracy_by_split
from leafline.operators.readings import deduplicate_readings
from leafline.operators.small_tables import create_local_table
from leafline.operators.splits import split_train_test
from leafline.sources.folders import write_report
from leafline.sources.tables import read_table, write_table
from leafline.workspace import checkpoint, resolve_output_folder

# Restrict the model's features to the conditions a tray can measure and control.
_TRAY_ROLES = Roles(CROP_TARGET, (), GROWING_CONDITIONS)


def train_and_evaluate(
    samples: DataFrame, output: str
) -> tuple[CropClassifier, DataFrame]:
    """Train on 80% of each crop's samples, save the ``model`` and report its test ``accuracy``.

    Returns the reloaded model and the labelled samples with their split and predictions.
    """
    spark = samples.sparkSession
    split_samples = checkpoint(
        split_train_test(_filter_labelled(samples), CROP_TARGET, "sample_id")
    )
    fitted_model = CropClassifier.fit(
        split_samples.filter("split = 'train'"), Roles.of(samples)
    )
    fitted_model.save(spark, f"{output}/model")
    model = CropClassifier.load(spark, f"{output}/model")
    predictions = model.predict(split_samples)
    accuracy = compute_accuracy_by_split(
        predictions.filter("split = 'test'"), CROP_TARGET, "predicted_label"
    )
    write_report(spark, output, "accuracy", accuracy)
    return model, predictions


def get_initial_sample(samples: DataFrame) -> DataFrame:
    """Return the first labelled sample by ID, used to initialise every crop's setpoint search."""
    return _filter_labelled(samples).orderBy("sample_id").limit(1)


def stratified_crop_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the samples into 80% train and 20% test, stratified by crop."""
    samples = _filter_labelled(read_table(spark, data_dir, "crop_samples"))
    return split_train_test(
        samples.select("sample_id", CROP_TARGET), CROP_TARGET, "sample_id"
    )


def train_crop_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and evaluate a classifier that predicts the crop from its growing conditions.

    Saves the classifier and its preprocessing as ``model`` and reports the test ``accuracy``.
    """
    samples = read_table(spark, data_dir, "crop_samples")
    _, predictions = train_and_evaluate(
        samples, resolve_output_folder(spark, output_dir)
    )
    return predictions.select(
        "sample_id", "label", "split", "predicted_label", "probability"
    )


def match_crop_to_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the crop that best matches the tray's environment for each reading.

    The model is saved as ``model`` and reloaded for scoring. Invalid values are mean-imputed.
    """
    model_path = f"{resolve_output_folder(spark, output_dir)}/model"
    samples = _filter_labelled(read_table(spark, data_dir, "crop_samples"))
    CropClassifier.fit(samples, _TRAY_ROLES).save(spark, model_path)
    n_valid_expr = " + ".join(f"int({name} IS NOT NULL)" for name in GROWING_CONDITIONS)
    readings = (
        deduplicate_readings(read_table(spark, data_dir, "sensor_readings"))
        .selectExpr(
            "reading_id",
            "tray_id",
            *(f"{valid_or_null(c)} AS {c}" for c in GROWING_CONDITIONS),
        )
        .selectExpr("*", f"{n_valid_expr} AS n_valid")
        .filter("n_valid > 0")
    )
    return (
        CropClassifier.load(spark, model_path)
        .predict(readings)
        .selectExpr(
            "reading_id",
            "tray_id",
            "n_valid",
            "predicted_label AS predicted_crop",
            "probability",
        )
    )


def suggest_crop_conditions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find each crop's most typical conditions within the limits and write ``setpoints``."""
    samples = _filter_labelled(read_table(spark, data_dir, "crop_samples"))
    setpoints = CropClassifier.fit(samples, _TRAY_ROLES).suggest(
        get_initial_sample(samples)
    )
    return write_table(
        setpoints, f"{resolve_output_folder(spark, output_dir)}/setpoints"
    )


def crop_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by the drop in crop model performance when each one is masked."""
    samples = _filter_labelled(read_table(spark, data_dir, "crop_samples"))
    importances = CropClassifier.fit(samples, Roles.of(samples)).importances(
        ensure_parallelism(samples)
    )
    ranked = sorted(importances, key=lambda feature: (-importances[feature], feature))
    rows = (
        (feature, importances[feature], rank)
        for rank, feature in enumerate(ranked, start=1)
    )
    return create_local_table(
        spark, "feature string, importance double, place int", rows
    )


def _filter_labelled(samples: DataFrame) -> DataFrame:
    return samples.filter(f"{CROP_TARGET} <> ''")
