"""Epoch, checkpoint and run metrics aggregated from batch-level training logs."""

from pyspark.sql import DataFrame

from leafline.functions.scalars import exprs, finite_or_null
from leafline.operators.ordered import OrderedGroups, preceding_max, group_aggregate

PATIENCE, MAX_EPOCHS = 10, 50

_BATCH_KEY = ("run_id", "epoch", "phase", "batch_no")
_IS_VALIDATION = "phase = 'val' AND correct IS NOT NULL AND total IS NOT NULL"
_VAL_ACCURACY = (
    f"sum(correct) FILTER (WHERE {_IS_VALIDATION}) "
    f"/ greatest(sum(total) FILTER (WHERE {_IS_VALIDATION}), 1) AS val_accuracy"
)


def compute_epoch_curves(log: DataFrame) -> DataFrame:
    """Compute the mean of finite training losses and the validation accuracy per run and epoch."""
    train_loss = f"if(phase = 'train', {finite_or_null('loss')}, NULL)"
    return (
        log.dropDuplicates(list(_BATCH_KEY))
        .groupBy("run_id", "epoch")
        .agg(
            *exprs(
                f"count({train_loss}) AS n_batches",
                f"count_if(phase = 'train') - count({train_loss}) AS n_bad_batches",
                f"coalesce(avg({train_loss}), 0) AS mean_loss",
                _VAL_ACCURACY,
            )
        )
    )


def compute_epoch_accuracies(log: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute ``val_accuracy`` for each run and epoch that has validation batches."""
    val_batches = log.filter(_IS_VALIDATION).select(
        *extra_keys, *_BATCH_KEY, "correct", "total"
    )
    return (
        val_batches.distinct()
        .groupBy(*extra_keys, "run_id", "epoch")
        .agg(*exprs(_VAL_ACCURACY))
    )


def mark_checkpoint_epochs(log: DataFrame) -> DataFrame:
    """Flag the epochs that strictly improve their run's best accuracy, and the last such epoch."""
    run_groups = OrderedGroups(log.filter(_IS_VALIDATION), ["run_id"], ["epoch"])
    with_best = run_groups.scan(
        compute_epoch_accuracies(log),
        earlier=preceding_max("val_accuracy"),
        overall=group_aggregate("max", "val_accuracy"),
    )
    return with_best.selectExpr(
        "run_id",
        "epoch",
        "val_accuracy",
        "greatest(earlier, 0) AS best_before",
        "val_accuracy > best_before AS saved",
        "saved AND val_accuracy = overall AS is_final",
    )


def find_early_stopping_points(
    log: DataFrame, patience: int = PATIENCE, max_epochs: int = MAX_EPOCHS
) -> DataFrame:
    """Return each run's stop epoch, stop reason and best epoch under early stopping.

    ``max_epochs`` also bounds the size of each run's window partition.
    """
    epochs = compute_epoch_accuracies(
        log.filter(f"epoch >= 1 AND epoch <= {max_epochs}")
    )
    running_window = "OVER (PARTITION BY run_id ORDER BY epoch)"
    running_best = epochs.selectExpr(
        "run_id",
        "epoch",
        f"max_by(epoch, struct(val_accuracy, -epoch)) {running_window} AS best_epoch",
        f"max(val_accuracy) {running_window} AS best_accuracy",
    )
    state = "struct(epoch, best_epoch, best_accuracy)"
    patience_exhausted = f"epoch - best_epoch >= {patience}"
    stop_expr = f"coalesce(min({state}) FILTER (WHERE {patience_exhausted}), max({state})) AS stop"
    reason_expr = f"""
        CASE WHEN {patience_exhausted} THEN 'patience'
             WHEN epoch = {max_epochs} THEN 'max_epochs'
             ELSE 'log_ended' END AS reason"""
    return (
        running_best.groupBy("run_id")
        .agg(*exprs(stop_expr))
        .select("run_id", "stop.*")
        .selectExpr(
            "run_id", "epoch AS stop_epoch", reason_expr, "best_epoch", "best_accuracy"
        )
    )


def build_leaderboard(
    log: DataFrame, test_predictions: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each model's top runs by validation accuracy, with their test accuracy.

    Spark applies the rank limit before the shuffle, so no task receives all runs of a model.
    """
    runs = (
        compute_epoch_accuracies(log, "model")
        .groupBy("model", "run_id")
        .agg(
            *exprs(
                "max_by(epoch, struct(val_accuracy, -bigint(epoch))) AS best_epoch",
                "max(val_accuracy) AS val_accuracy",
            )
        )
    )
    rank_expr = "row_number() OVER (PARTITION BY model ORDER BY val_accuracy DESC, run_id) AS place"
    test_accuracies = test_predictions.groupBy("run_id").agg(
        *exprs("avg(int(predicted_class = true_class)) AS test_accuracy")
    )
    return (
        runs.selectExpr("*", rank_expr)
        .filter(f"place <= {top_n}")
        .join(test_accuracies, "run_id", "left")
        .select(
            "model", "place", "run_id", "best_epoch", "val_accuracy", "test_accuracy"
        )
    )
