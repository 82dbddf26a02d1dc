"""Tests for the classification report, using a worked example, and for the CLI."""

import pyarrow.parquet as pq
import pytest

from leafline import cli
from leafline.domain import HEALTH_CLASSES
from leafline.plans.catalogue import JOBS
from leafline.plans.runs.scores import evaluate_test_set
from tests.support import collect_by_key, write_tables

# A test set of 75 images per class: rows are true classes, columns are predicted classes.
CONFUSION_MATRIX = [
    [67, 0, 6, 2, 0, 0, 0],
    [0, 64, 0, 0, 0, 0, 11],
    [19, 0, 53, 0, 0, 1, 2],
    [0, 0, 0, 75, 0, 0, 0],
    [0, 8, 2, 0, 61, 4, 0],
    [0, 0, 0, 12, 0, 63, 0],
    [0, 0, 3, 0, 9, 0, 63],
]
# Expected precision, recall and F1 for CONFUSION_MATRIX, rounded to four decimal places.
CLASSIFICATION_REPORT = {
    "Healthy": (0.7791, 0.8933, 0.8323),
    "Water Stress": (0.8889, 0.8533, 0.8707),
    "Nitrogen Deficiency": (0.8281, 0.7067, 0.7626),
    "Phosphorus Deficiency": (0.8427, 1.0, 0.9146),
    "Potassium Deficiency": (0.8714, 0.8133, 0.8414),
    "Temperature Stress": (0.9265, 0.84, 0.8811),
    "pH Imbalance": (0.8289, 0.84, 0.8344),
    "macro avg": (0.8522, 0.8495, 0.8482),
    "weighted avg": (0.8522, 0.8495, 0.8482),
    "accuracy": (0.8495, 0.8495, 0.8495),
}


def test_report_and_confusion_matrix_match_worked_example(spark, tmp_path):
    label_pairs = [
        (t, p)
        for t, row in enumerate(CONFUSION_MATRIX)
        for p, count in enumerate(row)
        for _ in range(count)
    ]
    scores = [
        {
            "score_id": i,
            "run_id": 1,
            "split": "test",
            "label": t,
            "fused_logits": [float(c == p) for c in range(7)],
        }
        for i, (t, p) in enumerate(label_pairs)
    ]
    data_dir = write_tables(tmp_path / "farm", eval_scores=scores)
    report = collect_by_key(evaluate_test_set(spark, data_dir, str(tmp_path)), "item")
    metrics = ("precision", "recall", "f1")
    assert {
        item: tuple(round(row[name], 4) for name in metrics)
        for item, row in report.items()
    } == CLASSIFICATION_REPORT

    matrix = collect_by_key(
        spark.read.csv(f"{tmp_path}/confusion_matrices", header=True), "true_class"
    )
    assert [
        [int(matrix[t][p]) for p in HEALTH_CLASSES] for t in HEALTH_CLASSES
    ] == CONFUSION_MATRIX


def test_cli_passes_options_and_writes_result(spark, odd_farm, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        ["run_leaderboard", odd_farm, "--places", "2", "--result", f"{tmp_path}/top"]
    )
    assert sorted(pq.read_table(tmp_path / "top")["place"].to_pylist()) == [1, 1, 2]


def test_cli_prints_help_for_every_job(capsys):
    parser = cli.build_parser()
    for job in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job, "--help"])
        assert job in capsys.readouterr().out
