"""Tests for cluster labelling, model inference, and publishing and evaluating diagnoses."""

import json
from collections import Counter
from statistics import fmean

import numpy as np
import pytest

from leafline.domain import CLASS_FOLDERS
from leafline.functions import colour, masks
from leafline.functions.png import decode_png
from leafline.models import network
from leafline.models.health import HealthNetwork
from leafline.operators import images
from leafline.plans.clusters import labelling
from leafline.plans.images.networks import classify_folder
from leafline.plans.images.self_supervised import self_supervised_health_model
from leafline.plans.sensors.fusion import evaluate_sensor_fusion, fuse_diagnoses
from leafline.plans.services import streams
from tests.live_farm import LiveFarm
from tests.support import (
    make_arrow_table,
    at,
    collect_by_key,
    collect_rows,
    read_stored_rows,
    write_tables,
)

LOW_CONFIDENCE_PROBABILITIES = [0.4, 0.0, 0.3, 0.3, 0.0, 0.0, 0.0]


def reading(tray: int, time: int, **values) -> dict:
    return {"reading_id": 1000 * tray + time, "tray_id": tray, "ts": at(time), **values}


def result(tray: int, time: int, probs: list[float] | None) -> dict:
    return {
        "result_id": 1000 * tray + time,
        "tray_id": tray,
        "ts": at(time),
        "probs": probs,
    }


def test_documents_update_on_late_readings_and_camera_outage(spark, odd_farm, tmp_path):
    farm = LiveFarm(tmp_path, odd_farm, ["vision_results", "sensor_readings"])

    def deliver_and_publish(results: list[dict], readings: list[dict]) -> dict:
        farm.deliver("vision_results", results)
        farm.deliver("sensor_readings", readings)
        job = streams.publish_diagnosis_documents
        return collect_by_key(job(spark, farm.data_dir, farm.output), "tray_id")

    def get_outcomes(rows: dict) -> list[tuple]:
        return [(rows[tray]["mode"], rows[tray]["class_id"]) for tray in sorted(rows)]

    results = [
        result(1, 20, LOW_CONFIDENCE_PROBABILITIES),
        result(2, 0, LOW_CONFIDENCE_PROBABILITIES),
        result(3, 0, None),
    ]
    first = deliver_and_publish(
        results, [reading(2, 60), reading(4, -30, p=1.0), reading(4, 30)]
    )
    assert get_outcomes(first) == [
        ("vision", 0),
        ("vision", 0),
        ("none", None),
        ("sensor", 0),
    ]
    second = deliver_and_publish(
        [result(4, 10, LOW_CONFIDENCE_PROBABILITIES)],
        [reading(1, -40, n=1.0), reading(2, 61, k=1.0)],
    )
    assert get_outcomes(second) == [
        ("fused", 2),
        ("sensor", 4),
        ("none", None),
        ("fused", 3),
    ]

    midnight_micros = int(at(0).timestamp()) * 10**6
    failed_diagnosis = {"ts": midnight_micros, "mode": "none"}
    assert json.loads(second[3]["document"]) == {
        "current": failed_diagnosis,
        "camera": failed_diagnosis,
    }
    assert json.loads(first[4]["document"]).keys() == {"current"}
    assert (second[2]["ts"], second[2]["camera_scores"]) == (
        at(61),
        LOW_CONFIDENCE_PROBABILITIES,
    )
    assert json.loads(second[2]["document"])["current"] == {
        "ts": midnight_micros + 61 * 10**6,
        "mode": "sensor",
        "scores": [0, 0, 0, 0, 1, 0, 0],
        "class_name": "Potassium Deficiency",
        "confidence": 1,
    }


def test_camera_diagnosis_matches_latest_stored_result(spark, small_farm, tmp_path):
    farm = LiveFarm(tmp_path, small_farm, ["vision_results", "sensor_readings"])
    farm.run_in_parts(spark, streams.publish_diagnosis_documents)
    farm.crash_before_last_commit()
    published_df = streams.publish_diagnosis_documents(
        spark, farm.data_dir, farm.output
    )
    fused = collect_by_key(fuse_diagnoses(spark, small_farm), "result_id")
    expected = dict.fromkeys(
        row["tray_id"] for row in read_stored_rows(small_farm, "sensor_readings")
    )
    results = read_stored_rows(small_farm, "vision_results")
    for row in sorted(results, key=lambda row: (row["ts"], row["result_id"])):
        expected[row["tray_id"]] = fused[row["result_id"]]["scores"]
    assert dict(published_df.select("tray_id", "camera_scores").collect()) == expected


def test_saved_network_scores_frames_and_late_reading_updates_diagnosis(
    spark, odd_farm, tmp_path
):
    weights = network.init_weights(
        network.BACKBONE | network.health_head_shapes(2), seed=0
    )
    zero_weights = {name: 0 * matrix for name, matrix in weights.items()}
    model_path = f"{tmp_path}/model"
    HealthNetwork(["Nitrogen_Deficiency", "Water_Stress"], zero_weights).save(
        spark, model_path, 1
    )
    farm = LiveFarm(tmp_path, odd_farm, ["camera_frames", "sensor_readings"])
    image_fields = {"height": 1, "width": 1, "pixels": b"abc"}
    farm.deliver(
        "camera_frames", [{"frame_id": 7, "tray_id": 1, "ts": at(5), **image_fields}]
    )
    outcomes = []
    for readings in ([], [reading(1, -5, n=1.0)]):
        farm.deliver("sensor_readings", readings)
        diagnoses_df = streams.live_diagnosis_service(
            spark, farm.data_dir, farm.output, model_path
        )
        (row,) = diagnoses_df.collect()
        outcomes.append((row.reading_id, row.mode, row.class_id))
    assert row.neural_probs == [0, 0.5, 0.5, 0, 0, 0, 0]
    assert outcomes == [(None, "vision", 1), (995, "fused", 2)]


def test_leaf_features_are_independent_of_background(spark):
    frames = []
    for frame_id, background in enumerate([(90, 90, 90), (110, 90, 85)]):
        image = np.full((60, 60, 3), background, np.uint8)
        image[20:34, 20:34] = (40, 160, 60)
        frames.append(
            {"frame_id": frame_id, "height": 60, "width": 60, "pixels": image.tobytes()}
        )
    frames_df = spark.createDataFrame(make_arrow_table("camera_frames", frames))
    first, second = collect_rows(images.segment(frames_df, []))
    assert first == second and first["leaf_pixels"] > 0
    first, second = collect_rows(images.extract_leaf_features(frames_df, []))
    assert first == second


def test_fusion_evaluation_counts_cases_where_only_fused_mode_is_correct(
    spark, tmp_path
):
    inspections = [
        {
            "image_path": f"{index}.png",
            "tray_id": tray,
            "ts": at(time),
            "health_class": label,
        }
        for index, (tray, time, label) in enumerate(
            [(1, 0, 3), (1, 60, 2), (1, 61, 3), (2, 0, 0)]
        )
    ]
    tied_probs = [0.5, 0, 0, 0.5, 0, 0, 0]
    data_dir = write_tables(
        tmp_path,
        leaf_embeddings=inspections,
        vision_results=[
            result(1, 0, tied_probs),
            result(1, 9, None),
            result(2, 0, LOW_CONFIDENCE_PROBABILITIES),
        ],
        sensor_readings=[reading(1, -60, n=1.0, p=1.0), reading(1, 1)] * 2,
    )
    metrics = {
        row[:2]: row[2:] for row in evaluate_sensor_fusion(spark, data_dir).collect()
    }
    assert len(metrics) == 21
    assert metrics["vision", 0] == (0, 2, 0, 0, 0, 0)
    assert metrics["sensor", 2] == metrics["fused", 3] == (1, 2, 1, 0.5, 1, 0.5)


def test_clusters_are_named_by_majority_vote_with_manual_override(
    spark, small_farm, tmp_path
):
    named_rows = collect_rows(
        labelling.name_clusters(spark, small_farm, f"{tmp_path}/draft")
    )
    labels_by_path = {
        r["image_path"]: r["health_class"]
        for r in read_stored_rows(small_farm, "leaf_embeddings")
    }
    for cluster_id in range(7):
        cluster_rows = [row for row in named_rows if row["cluster_id"] == cluster_id]
        votes = [
            sum(labels_by_path[row["image_path"]] == label for row in cluster_rows)
            for label in range(7)
        ]
        expected = (
            CLASS_FOLDERS[np.argmax(votes)],
            sum(votes),
            max(votes) / max(sum(votes), 1),
        )
        actual = {
            (row["class_name"], row["n_inspected"], row["agreement"])
            for row in cluster_rows
        }
        assert actual == {expected if any(votes) else (None, 0, None)}

    assignments_path = f"{tmp_path}/draft/cluster_assignments"
    names_csv = tmp_path / "names.csv"
    names_csv.write_text(
        "cluster_id,class_name\n5,Healthy\n0,Wilted\n1,Healthy\n1,Healthy\n2,\n"
    )
    labelling.apply_cluster_names(
        spark, assignments_path, str(names_csv), f"{tmp_path}/draft"
    )
    unnamed_df = spark.read.parquet(f"{tmp_path}/draft/unnamed_clusters")
    assert collect_by_key(unnamed_df, "cluster_id").keys() == {2, 3, 4, 6}
    assert len(list((tmp_path / "draft" / "replaced").iterdir())) == 2
    named_images_path = f"{tmp_path}/draft/named_images"
    dataset_df = labelling.build_labelled_dataset(
        spark, small_farm, named_images=named_images_path
    )
    names = {5: "Healthy", 0: "Wilted", 1: "Healthy"}
    assert dict(dataset_df.select("image_path", "class_name").collect()) == {
        row["image_path"]: names[row["cluster_id"]]
        for row in named_rows
        if row["cluster_id"] in names
    }
    names_csv.write_text("cluster_id,class_name\n1,Healthy\n1,Water_Stress\n")
    with pytest.raises(ValueError, match="cluster 1 several names"):
        labelling.apply_cluster_names(spark, assignments_path, str(names_csv))


def test_export_skips_unsafe_paths(spark, odd_farm, tmp_path):
    exported = collect_rows(
        labelling.export_dataset_folders(spark, odd_farm, str(tmp_path))
    )
    unsafe = collect_by_key(
        spark.read.parquet(f"{tmp_path}/unsafe_paths"), "image_path"
    )
    assert exported and unsafe.keys() == {"dataset/val//a.png"}


def test_predictions_agree_with_nearest_training_image(spark, small_farm):
    predictions = collect_by_key(classify_folder(spark, small_farm), "path")
    mean_colours = {}
    for row in read_stored_rows(small_farm, "leaf_files"):
        try:
            image = decode_png(row["content"])
        except ValueError:
            assert predictions.pop(row["path"], {"probs": None})["probs"] is None
            continue
        leaf_pixels = image[masks.leaf_mask(colour.apply_grey_world(image))]
        mean_colours[row["path"]] = leaf_pixels.sum(axis=0) / max(len(leaf_pixels), 1)
    train_paths = [path for path in mean_colours if path.startswith("dataset/train/")]
    matches = []
    for path, row in predictions.items():
        assert row["predicted_class"] == sorted(CLASS_FOLDERS)[np.argmax(row["probs"])]
        nearest = min(
            train_paths,
            key=lambda other: np.linalg.norm(mean_colours[other] - mean_colours[path]),
        )
        matches.append(nearest.split("/")[2] == row["predicted_class"])
    assert fmean(matches) >= 0.6


def test_self_supervised_model_trains_and_reruns_with_manual_cluster_names(
    spark, large_farm, tmp_path
):
    first_run = collect_by_key(
        self_supervised_health_model(spark, large_farm, str(tmp_path)), "image_path"
    )
    held_out = [row for row in first_run.values() if row["split"] != "train"]
    recalls = [
        fmean(
            row["predicted_class"] == name
            for row in held_out
            if row["class_name"] == name
        )
        for name in (f"cluster_{cluster_id}" for cluster_id in range(7))
    ]
    assert fmean(recalls) >= 0.35 and {len(row["scores"]) for row in held_out} == {50}
    file_counts = Counter(
        file.parts[-3:-1] for file in tmp_path.glob("training_1/dataset/*/*/*")
    )
    used_rows = (row for row in first_run.values() if row["split"] != "unused")
    assert file_counts == Counter(
        (row["split"], row["class_name"]) for row in used_rows
    )

    (tmp_path / "names.csv").write_text(
        "cluster_id,class_name\n0,Healthy\n1,Water_Stress\n"
    )
    rerun_df = self_supervised_health_model(
        spark, large_farm, str(tmp_path), f"{tmp_path}/names.csv"
    )
    for row in collect_rows(rerun_df):
        assert row["cluster_id"] == first_run[row["image_path"]]["cluster_id"]
        assert row["class_name"] == {0: "Healthy", 1: "Water_Stress"}.get(
            row["cluster_id"]
        )
    assert len(list(tmp_path.glob("clustering/*/encoder"))) == 1
