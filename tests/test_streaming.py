"""Tests for streaming services with incremental input, restarts and crash recovery."""

from inspect import signature
from statistics import fmean

import numpy as np
import pytest

from leafline.domain import CROP_CATEGORICAL_FEATURES
from leafline.operators.points import Points
from leafline.plans import load_job_sql
from leafline.plans.services import streams
from leafline.session import overridden
from leafline.sources.tables import stream_table
from leafline.sources.versioned import KeyedTable
from leafline.streaming import service
from leafline.streaming.clusters import learn_centres
from leafline.streaming.sensors import upsert_latest_readings, track_packet_loss
from tests import brute_force
from tests.live_farm import LiveFarm
from tests.support import (
    assert_matches_definition,
    at,
    collect_by_key,
    collect_rows,
    run_sql,
    read_stored_rows,
    write_tables,
)

SOURCES_BY_JOB = {
    "stream_sensor_ingest": ["sensor_lines"],
    "stream_state_upsert": ["sensor_readings"],
    "stream_stale_feed_fallback": ["sensor_readings"],
    "stream_packet_loss": ["sensor_readings"],
    "control_loop_service": ["sensor_readings"],
    "stream_selection_changes": ["crop_selections"],
    "stream_setpoint_lookup": ["crop_selections"],
    "stream_diagnosis_windows": ["sensor_readings", "vision_results"],
}


def test_late_polls_retract_and_restore_selection_change(spark, odd_farm, tmp_path):
    farm = LiveFarm(tmp_path, odd_farm, ["crop_selections"])

    def process_polls(*polls):
        rows = [
            {"poll_id": time, "tray_id": 1, "ts": at(time), "selected_crop": crop}
            for time, crop in polls
        ]
        farm.deliver("crop_selections", rows)
        result_df = streams.stream_selection_changes(spark, farm.data_dir, farm.output)
        return dict(result_df.select("poll_id", "previous_crop").collect())

    assert process_polls((10, "rice"), (20, "rice"), (50, "maize")) == {
        10: None,
        50: "rice",
    }
    assert process_polls((30, "maize")) == {10: None, 30: "rice"}
    assert process_polls((40, "jute")) == {
        10: None,
        30: "rice",
        40: "maize",
        50: "jute",
    }


def test_drops_only_rows_beyond_allowed_lateness(spark, odd_farm, tmp_path):
    farm = LiveFarm(tmp_path, odd_farm, ["sensor_readings"])
    for seq_numbers in ([0, 9], [1, 8, 9]):
        packets = [
            {"node_id": 1, "boot_no": 0, "seq": seq, "ts": at(60 * seq)}
            for seq in seq_numbers
        ]
        farm.deliver("sensor_readings", packets)
        result_df = streams.stream_packet_loss(
            spark, farm.data_dir, farm.output, lateness="5 minutes"
        )
    assert result_df.select("expected", "received").first() == (10, 3)


def test_uses_rocksdb_state_store_on_cluster(spark, odd_farm, tmp_path, monkeypatch):
    monkeypatch.setattr(service, "runs_locally", lambda spark: False)
    farm = LiveFarm(tmp_path, odd_farm, ["sensor_readings"])
    result_df = farm.run_in_parts(spark, streams.stream_packet_loss)
    assert_matches_definition(result_df, "stream_packet_loss", odd_farm)
    assert any(tmp_path.rglob("*.changelog"))


def test_controller_preserves_state_when_join_terminates_early(
    spark, odd_farm, tmp_path
):
    farm = LiveFarm(tmp_path, odd_farm, ["sensor_readings"])
    # A sort-merge join stops reading at the last tray with setpoints, and most trays sort after it.
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for start_id in (0, 100):
            reading_ids = range(start_id, start_id + 100)
            rows = [
                {"reading_id": n, "tray_id": n % 100, "ts": at(n), "p": 20}
                for n in reading_ids
            ]
            farm.deliver("sensor_readings", rows)
            result_df = streams.control_loop_service(spark, farm.data_dir, farm.output)
    assert dict(result_df.select("tray_id", "error_sum").collect()) == {1: 1.0, 2: 1.0}


def test_packet_loss_uses_one_state_row_for_many_packets_and_duplicates(
    spark, odd_farm, tmp_path
):
    farm = LiveFarm(tmp_path, odd_farm, ["sensor_readings"])
    packets = [
        {"node_id": 1, "boot_no": 0, "seq": seq, "ts": at(0)} for seq in range(5000)
    ]
    farm.deliver("sensor_readings", packets + packets[:1] * 20_000)
    tracker = track_packet_loss(
        stream_table(spark, farm.data_dir, "sensor_readings"), farm.output
    )
    query = tracker.start("100 milliseconds")
    try:
        query.processAllAvailable()
        operators = query.recentProgress[0].stateOperators
    finally:
        query.stop()
    assert [operator.numRowsTotal for operator in operators] == [1]
    assert tracker.result().first().received == 5000


def test_running_service_processes_available_files(spark, odd_farm, tmp_path):
    farm = LiveFarm(tmp_path, odd_farm, ["sensor_readings"])
    for reading_id in (2, 1):
        farm.deliver(
            "sensor_readings",
            [{"reading_id": reading_id, "tray_id": 1, "ts": at(reading_id)}],
        )
    readings_df = stream_table(
        spark, farm.data_dir, "sensor_readings", files_per_batch=1
    )
    upsert_service = upsert_latest_readings(readings_df, farm.output)
    query = upsert_service.start("100 milliseconds")
    try:
        query.processAllAvailable()
        assert query.isActive and upsert_service.result().first().reading_id == 2
    finally:
        query.stop()


def test_crop_advice_accepts_csv_with_different_columns_and_no_ids(
    spark, odd_farm, tmp_path
):
    header = "N,P,K,temperature,humidity,ph,Wind (km/h),label," + ",".join(
        CROP_CATEGORICAL_FEATURES
    )
    lines = [
        f"{n + i},50,60,25,70,6.5,{i % 5 or ''},{crop},{i % 3},1,2"
        for crop, n in (("rice", 30), ("maize", 140))
        for i in range(20)
    ]
    (tmp_path / "samples.csv").write_text("\r\n".join([header, *lines]))
    advice_df = streams.crop_advice_service(
        spark, odd_farm, samples_csv=f"{tmp_path}/samples.csv"
    )
    nitrogen = dict(advice_df.select("crop", "n").collect())
    assert nitrogen["rice"] < 60 and nitrogen["maize"] > 130


def test_live_diagnosis_matches_batch_results(spark, training_farm, tmp_path):
    farm = LiveFarm(tmp_path, training_farm, ["camera_frames"])
    result = collect_by_key(
        farm.run_in_parts(spark, streams.live_diagnosis_service), "frame_id"
    )
    frames = {
        row["frame_id"]: row for row in read_stored_rows(training_farm, "camera_frames")
    }

    vision_results = [
        {**frames[key], "result_id": key, "probs": row["neural_probs"]}
        for key, row in result.items()
    ]
    readings = read_stored_rows(training_farm, "sensor_readings")
    batch_dir = write_tables(
        tmp_path / "stored", vision_results=vision_results, sensor_readings=readings
    )
    for fused in run_sql(batch_dir, load_job_sql()["fuse_diagnoses"]).to_pylist():
        assert all(
            result[fused["result_id"]][name] == fused[name]
            for name in ("reading_id", "mode", "class_id")
        )

    is_correct = []
    for key, frame in frames.items():
        probs = result[key]["neural_probs"]
        expected_size = 3 * (frame["height"] or 0) * (frame["width"] or 0)
        assert (probs is not None) == (0 < expected_size == len(frame["pixels"] or b""))
        if probs and frame["health_class"] is not None:
            is_correct.append(np.argmax(probs) == frame["health_class"])
    assert fmean(is_correct) >= 0.8

    sorted_frames = sorted(
        frames.values(), key=lambda frame: (frame["ts"], frame["frame_id"])
    )
    latest_df = KeyedTable(
        spark, f"{farm.output}/latest", ["tray_id"], ["ts", "frame_id"]
    ).read()
    expected = {frame["tray_id"]: frame["frame_id"] for frame in sorted_frames}
    assert dict(latest_df.select("tray_id", "frame_id").collect()) == expected


def test_minibatch_kmeans_processes_each_embedding_once(spark, training_farm):
    _, vectors = brute_force.load_standardised_embeddings(training_farm)
    result = collect_rows(streams.stream_minibatch_clusters(spark, training_farm))
    assert [row["cluster_id"] for row in result] == list(range(7))
    assert {row["n_images"] for row in result} == {len(vectors)}
    distances = brute_force.compute_distances(
        vectors, [row["centre"] for row in result]
    )
    cost = (distances.min(axis=1) ** 2).sum()
    assert cost <= 1.05 * brute_force.best_kmeans_cost(vectors, 7)


def test_minibatch_kmeans_recovers_centres_from_batches_sorted_by_cluster(
    spark, odd_farm, tmp_path
):
    farm = LiveFarm(tmp_path, odd_farm, ["leaf_embeddings"])
    true_centres = 20 * np.eye(7)
    vectors = true_centres.repeat(100, axis=0) + np.random.default_rng(0).normal(
        size=(700, 7)
    )

    def update_centres():
        points = Points(stream_table(spark, farm.data_dir, "leaf_embeddings"))
        return collect_rows(learn_centres(points, farm.output).catch_up())

    for batch, n_centres in zip(np.split(vectors, [3, 200]), (0, 7, 7)):
        farm.deliver(
            "leaf_embeddings", [{"embedding": vector} for vector in batch.tolist()]
        )
        assert len(update_centres()) == n_centres
    farm.crash_before_last_commit()
    result = update_centres()
    assert {row["n_images"] for row in result} == {700}
    assert (
        brute_force.compute_distances(true_centres, [row["centre"] for row in result])
        .min(axis=1)
        .max()
        < 1
    )
