"""Classification metrics computed from model logits or any table of predictions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get, lit

from leafline.domain import HEAD_WEIGHTS, HEALTH_CLASSES, INTENSITY_TARGET, N_CLASSES
from leafline.functions.scalars import double, exprs, is_finite, safe_divide
from leafline.functions.scores import (
    argmax,
    class_name,
    cross_entropy,
    has_finite_values,
    is_valid_class_id,
    softmax,
)

SPLITS = ("train", "val", "test")

_METRICS = ("precision", "recall", "f1")
_HAS_LOGITS = has_finite_values("fused_logits", N_CLASSES)
_IS_VALID = f"{is_valid_class_id('label')} AND {_HAS_LOGITS}"


def compute_probabilities(scores_df: DataFrame) -> DataFrame:
    """Compute the fused head's class probabilities and predicted class for each scored image."""
    return (
        scores_df.filter(_HAS_LOGITS)
        .selectExpr(
            "score_id",
            f"{softmax('fused_logits')} AS probs",
            f"{argmax('fused_logits')} AS class_id",
        )
        .selectExpr(
            "*",
            f"{class_name('class_id')} AS class_name",
            "probs[class_id] AS confidence",
        )
    )


def get_labelled_predictions(scores_df: DataFrame) -> DataFrame:
    """Keep rows with valid labels and fused logits; add ``true_class`` and ``predicted_class``."""
    return scores_df.filter(_IS_VALID).selectExpr(
        "*", "label AS true_class", f"{argmax('fused_logits')} AS predicted_class"
    )


def confusion_matrices(
    predictions_df: DataFrame, group_cols: Sequence[str], n_classes: int = N_CLASSES
) -> DataFrame:
    """Build a dense confusion matrix per group as ``matrix[true_class][predicted_class]``."""
    counts_df = predictions_df.groupBy(
        *group_cols, "true_class", "predicted_class"
    ).count()
    entry_expr = f"struct(true_class * {n_classes} + predicted_class, count)"
    class_ids_expr = f"sequence(0, {n_classes - 1})"
    matrix_row_expr = (
        f"transform({class_ids_expr}, p -> coalesce(cells[t * {n_classes} + p], 0))"
    )
    return (
        counts_df.groupBy(*group_cols)
        .agg(expr(f"map_from_entries(collect_list({entry_expr})) AS cells"))
        .selectExpr(
            *group_cols,
            f"transform({class_ids_expr}, t -> {matrix_row_expr}) AS matrix",
        )
    )


def explode_confusion_matrices(matrices_df: DataFrame) -> DataFrame:
    """Explode confusion matrices into one row per cell."""
    matrix_rows_df = matrices_df.selectExpr(
        "* EXCEPT (matrix)", "posexplode(matrix) AS (true_class, counts)"
    )
    return matrix_rows_df.selectExpr(
        "* EXCEPT (counts)", "posexplode(counts) AS (predicted_class, n_images)"
    )


def format_confusion_matrices(
    matrices_df: DataFrame, class_names: Sequence[str] = HEALTH_CLASSES
) -> DataFrame:
    """Format confusion matrices with a row per true class and a column per predicted class."""
    group_cols = matrices_df.drop("matrix").columns
    return matrices_df.selectExpr(
        *group_cols, "posexplode(matrix) AS (class_id, counts)"
    ).select(
        *group_cols,
        get(lit(list(class_names)), "class_id").alias("true_class"),
        *(get("counts", i).alias(name) for i, name in enumerate(class_names)),
    )


def class_report(
    matrices_df: DataFrame, class_names: Sequence[str] = HEALTH_CLASSES
) -> DataFrame:
    """Compute a classification report with precision, recall, F1 and support per class.

    The report also includes macro and weighted averages and overall accuracy. Recall is
    equivalent to per-class accuracy. Division by zero yields 0.
    """
    group_cols = matrices_df.drop("matrix").columns
    class_metrics_df = (
        matrices_df.withColumn("names", lit(list(class_names)))
        .selectExpr("*", "posexplode(matrix) AS (class_id, counts)")
        .selectExpr(
            *group_cols,
            "names[class_id] AS item",
            "counts[class_id] AS hits",
            "aggregate(counts, 0L, (total, n) -> total + n) AS support",
            "aggregate(matrix, 0L, (total, other) -> total + other[class_id]) AS claimed",
        )
        .selectExpr(
            *group_cols,
            "item",
            f"{safe_divide('hits', 'claimed')} AS precision",
            f"{safe_divide('hits', 'support')} AS recall",
            f"{safe_divide('2 * hits', 'claimed + support')} AS f1",
            "support",
            "hits",
        )
    )
    summary_templates = {
        "macro avg": "avg({})",
        "weighted avg": safe_divide("sum({} * support)", "sum(support)"),
        "accuracy": safe_divide("sum(hits)", "sum(support)"),
    }

    def build_summary_expr(item: str) -> str:
        metric_fields = ", ".join(
            f"{summary_templates[item].format(name)} AS {name}" for name in _METRICS
        )
        return f"struct('{item}' AS item, {metric_fields}, sum(support) AS support)"

    summary_df = class_metrics_df.groupBy(*group_cols).agg(
        expr(f"array({', '.join(map(build_summary_expr, summary_templates))}) AS lines")
    )
    return class_metrics_df.drop("hits").unionByName(
        summary_df.selectExpr(*group_cols, "inline(lines)")
    )


def compute_run_accuracies(scores_df: DataFrame) -> DataFrame:
    """Compute each run's valid row count and accuracy per split, and its val-test accuracy gap."""
    is_correct = f"if({_IS_VALID}, int({argmax('fused_logits')} = label), NULL) AS hit"
    is_correct_by_split = {name: f"if(split = '{name}', hit, NULL)" for name in SPLITS}
    count_exprs = (f"count({is_correct_by_split[name]}) AS n_{name}" for name in SPLITS)
    accuracy_exprs = (
        f"coalesce(avg({is_correct_by_split[name]}), 0) AS {name}_accuracy"
        for name in SPLITS
    )
    return (
        scores_df.selectExpr("run_id", "split", is_correct)
        .groupBy("run_id")
        .agg(*exprs(*count_exprs, *accuracy_exprs))
        .selectExpr(
            "*",
            "if(n_val > 0 AND n_test > 0, val_accuracy - test_accuracy, NULL) AS gap",
        )
    )


def compute_accuracy_by_split(
    df: DataFrame, label_col: str, prediction_col: str
) -> dict[str, float]:
    """Collect the accuracy of each split, keyed by ``<split>_accuracy``. Assumes few splits."""
    accuracies = (
        df.groupBy("split")
        .agg(expr(f"avg(int({label_col} <=> {prediction_col}))"))
        .collect()
    )
    return {f"{split}_accuracy": accuracy for split, accuracy in sorted(accuracies)}


def compute_batch_losses(scores_df: DataFrame) -> DataFrame:
    """Compute the mean loss of each of the three heads and their weighted total per batch."""
    total_loss_expr = " + ".join(
        f"{double(weight)} * {head}_loss" for head, weight in HEAD_WEIGHTS.items()
    )
    return (
        get_labelled_predictions(scores_df)
        .filter(
            f"{is_finite('intensity')} AND {has_finite_values('cls_logits', N_CLASSES)}"
        )
        .groupBy("run_id", "split", "batch_no")
        .agg(
            *exprs(
                "count(*) AS n_images",
                f"avg({cross_entropy('cls_logits', 'label')}) AS cls_loss",
                f"avg({cross_entropy('fused_logits', 'label')}) AS fused_loss",
                f"avg(pow(double(intensity) - {double(INTENSITY_TARGET)}, 2)) AS intensity_loss",
            )
        )
        .selectExpr("*", f"{total_loss_expr} AS total_loss")
    )


def compare_heads(predictions_df: DataFrame) -> DataFrame:
    """Count images classified correctly by both heads, only one or neither, per run and class."""
    return (
        predictions_df.filter(has_finite_values("cls_logits", N_CLASSES))
        .selectExpr(
            "run_id",
            "label",
            "predicted_class = label AS fused",
            f"{argmax('cls_logits')} = label AS cls",
        )
        .groupBy("run_id", "label")
        .agg(
            *exprs(
                "count(*) AS n_images",
                "count_if(fused AND cls) AS both_right",
                "count_if(fused AND NOT cls) AS fused_only",
                "count_if(cls AND NOT fused) AS cls_only",
                "count_if(NOT (fused OR cls)) AS both_wrong",
            )
        )
    )
