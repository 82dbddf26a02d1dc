"""Jobs that analyse the training logs of each run."""

from pyspark.sql import DataFrame, SparkSession

from leafline.operators import training_logs
from leafline.operators.training_logs import MAX_EPOCHS, PATIENCE
from leafline.plans.runs.scores import read_test_predictions
from leafline.sources.tables import read_table


def training_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate batch logs into mean loss and validation accuracy per run and epoch."""
    return training_logs.compute_epoch_curves(
        read_table(spark, data_dir, "training_log")
    )


def best_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's checkpoint epochs, where validation accuracy reached a new best."""
    return training_logs.mark_checkpoint_epochs(
        read_table(spark, data_dir, "training_log")
    )


def early_stopping(
    spark: SparkSession,
    data_dir: str,
    patience: int = PATIENCE,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Find each run's stopping epoch (early stopping or ``max_epochs``) and its best epoch."""
    log = read_table(spark, data_dir, "training_log")
    return training_logs.find_early_stopping_points(log, patience, max_epochs)


def run_leaderboard(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Rank each model's top runs by validation accuracy and include their test accuracy."""
    log = read_table(spark, data_dir, "training_log")
    return training_logs.build_leaderboard(
        log, read_test_predictions(spark, data_dir), places
    )
