"""Tests for jobs that ingest sensor lines and update or export tray states."""

import json
from pathlib import Path

from leafline.plans.sensors.feeds import sensor_ingest
from leafline.plans.trays import selections, states
from leafline.sources.versioned import KeyedTable, VersionedTable
from tests.support import (
    assert_rows_equal,
    at,
    collect_by_key,
    collect_rows,
    read_stored_rows,
    write_tables,
)


def read_state_rows(spark, output_dir) -> list[dict]:
    return collect_rows(
        KeyedTable(spark, f"{output_dir}/tray_states", ["tray_id"]).read()
    )


def test_sensor_ingest_is_idempotent(spark, odd_farm, tmp_path):
    sensor_ingest(spark, odd_farm, str(tmp_path))
    statuses = collect_by_key(sensor_ingest(spark, odd_farm, str(tmp_path)), "line_id")
    readings, quarantine = (
        collect_by_key(VersionedTable(spark, f"{tmp_path}/{name}").read(), "line_id")
        for name in ("readings", "quarantine")
    )
    payloads = {
        row["line_id"]: row["payload"]
        for row in read_stored_rows(odd_farm, "sensor_lines")
    }
    assert readings.keys() == {
        key for key, row in statuses.items() if row["status"] == "ok"
    }
    assert quarantine.keys() == statuses.keys() - readings.keys()
    assert all(row["payload"] == payloads[key] for key, row in quarantine.items())


def test_bootstrap_is_idempotent(spark, odd_farm, tmp_path):
    first_run = collect_rows(
        states.bootstrap_tray_states(spark, odd_farm, str(tmp_path))
    )
    written_rows = read_state_rows(spark, tmp_path)
    second_run = collect_rows(
        states.bootstrap_tray_states(spark, odd_farm, str(tmp_path))
    )
    assert len(first_run) == len(second_run) == len(written_rows)
    assert any(row["created"] for row in first_run) and not any(
        row["created"] for row in second_run
    )
    assert_rows_equal(read_state_rows(spark, tmp_path), written_rows)


def test_merge_preserves_advice_and_is_idempotent(spark, odd_farm, tmp_path):
    states.merge_tray_states(spark, odd_farm, str(tmp_path))
    written_rows = read_state_rows(spark, tmp_path)
    second_run = collect_rows(states.merge_tray_states(spark, odd_farm, str(tmp_path)))
    assert {row["action"] for row in second_run} == {"kept"}
    assert_rows_equal(read_state_rows(spark, tmp_path), written_rows)

    def select_advice(rows):
        columns = ("tray_id", "available_crops", "ai_output")
        return [
            {name: row[name] for name in columns}
            for row in rows
            if row["tray_id"] < 100
        ]

    assert_rows_equal(
        select_advice(written_rows),
        select_advice(read_stored_rows(odd_farm, "tray_states")),
    )


def test_exported_documents_omit_null_and_nan_fields(spark, odd_farm, tmp_path):
    readings = [
        {
            "reading_id": 1,
            "tray_id": 1,
            "ts": at(5),
            "ph": 6.25,
            "n": 1e-7,
            "k": float("nan"),
        },
        {"reading_id": 2, "tray_id": 1, "ts": at(4), "ph": 7},
        {"reading_id": 3, "tray_id": 2, "ts": at(4)},
    ]
    stored_states = read_stored_rows(odd_farm, "tray_states")
    data_dir = write_tables(
        tmp_path / "farm", tray_states=stored_states, sensor_readings=readings
    )
    result = collect_by_key(
        states.export_state_documents(spark, data_dir, str(tmp_path)), "tray_id"
    )

    partial_conditions = dict.fromkeys(("temperature", "humidity", "P"), 20.5)
    full_conditions = partial_conditions | dict.fromkeys(("ph", "N", "K"), 20.5)
    expected = {
        1: {
            "sensors": {"ph": 6.25, "N": 1e-7},
            "ai_output": {
                "predicted_crop": "rice",
                "suggested_conditions": partial_conditions,
            },
        },
        2: {
            "ai_output": {
                "predicted_crop": " ",
                "suggested_conditions": full_conditions,
            }
        },
        3: {
            "selected_crop": 'lœss "b"',
            "ai_output": {
                "predicted_crop": "",
                "suggested_conditions": full_conditions,
            },
        },
        8: {"available_crops": ["rice", None], "sensors": partial_conditions},
        9: {"available_crops": []},
        10: {},
    }
    assert {
        tray: json.loads(row["document"]) for tray, row in result.items()
    } == expected
    assert [result[tray]["reading_id"] for tray in (1, 2, 3)] == [1, 3, None]
    files = Path(tmp_path, "state_documents").glob("*.json")
    lines = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert {line["tray_id"]: line["document"] for line in lines} == expected


def test_unknown_crops_are_reported(spark, odd_farm, tmp_path):
    selections.encode_crop_selections(spark, odd_farm, str(tmp_path))
    unknown_crops = collect_by_key(
        spark.read.parquet(f"{tmp_path}/unknown_crops"), "selected_crop"
    )
    assert unknown_crops.keys() == {"rice ", " ", "kale"}
