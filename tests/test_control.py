"""Test relay, streaming and closed-loop control against hand-computed and row-by-row results."""

from collections import defaultdict
from functools import partial
from itertools import pairwise

import pytest
from pyspark.sql import DataFrameReader

from leafline.domain import GROWING_CONDITIONS, VALID_RANGES
from leafline.operators.small_tables import create_local_table
from leafline.plans.sensors.control import actuator_duty_cycles, relay_commands
from leafline.plans.services import streams
from leafline.plans.trays.states import open_state_table
from leafline.sources.tables import read_table, stream_table, build_columns_ddl
from leafline.streaming.control import close_the_loop, run_controller
from leafline.streaming.selections import Adviser, publish_advice
from tests.live_farm import LiveFarm
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    at,
    collect_rows,
    read_stored_rows,
    write_tables,
)

RELAYS = [("heater", "temperature", 1), ("fan", "temperature", -1)]
RELAYS += [("pump", "humidity", 1), ("grow_light", "lux", 1)]


def state(temperature: float) -> dict:
    ai_output = {
        "predicted_crop": "rice",
        "suggested_conditions": {"temperature": temperature},
    }
    return {"tray_id": 1, "ai_output": ai_output}


def reading(seconds: int, temperature: float, **extra_fields) -> dict:
    return {
        "reading_id": seconds,
        "tray_id": 1,
        "ts": at(seconds),
        "temperature": temperature,
        **extra_fields,
    }


def poll(seconds: int, crop: str) -> dict:
    return {"poll_id": seconds, "tray_id": 1, "ts": at(seconds), "selected_crop": crop}


def read_setpoints(data_dir: str) -> dict:
    return {
        (row["tray_id"], variable): value
        for row in read_stored_rows(data_dir, "tray_states")
        if (row["ai_output"] or {}).get("predicted_crop")
        for variable, value in (row["ai_output"]["suggested_conditions"] or {}).items()
        if value is not None and abs(value) < float("inf")
    }


def read_valid_series(data_dir: str, variable: str) -> dict[int, list[dict]]:
    readings_by_id = {
        row["reading_id"]: row for row in read_stored_rows(data_dir, "sensor_readings")
    }
    series, (low, high) = defaultdict(list), VALID_RANGES[variable]
    for row in sorted(
        readings_by_id.values(), key=lambda row: (row["ts"], row["reading_id"])
    ):
        if row[variable] is not None and low <= row[variable] <= high:
            series[row["tray_id"]].append(row)
    return series


def compute_expected_commands(data_dir: str) -> list[dict]:
    setpoints, commands = read_setpoints(data_dir), []
    for actuator, variable, sign in RELAYS:
        for tray_id, rows in read_valid_series(data_dir, variable).items():
            setpoint = (
                15_000 if variable == "lux" else setpoints.get((tray_id, variable))
            )
            error_sum, is_on, tray_commands = 0, False, []
            for row in rows if setpoint is not None else ():
                error = setpoint - row[variable]
                error_sum = min(max(error_sum + error, -abs(setpoint)), abs(setpoint))
                response = 0.8 * error + 0.05 * error_sum
                if is_on != (is_on := sign * response > 1e-6):
                    key_fields = {
                        "reading_id": row["reading_id"],
                        "actuator": actuator,
                        "tray_id": tray_id,
                    }
                    tray_commands.append(
                        {
                            **key_fields,
                            "ts": row["ts"],
                            "is_on": is_on,
                            "response": response,
                        }
                    )
            for command, next_command in pairwise([*tray_commands, None]):
                command["held_seconds"] = (
                    next_command
                    and (next_command["ts"] - command["ts"]).total_seconds()
                )
            commands += tray_commands
    return commands


def create_adviser(spark, farm: LiveFarm) -> Adviser:
    rows = [("rice", 25.0, *[None] * 5), ("maize", 30.0, *[None] * 5)]
    conditions_df = create_local_table(
        spark, f"crop string, {build_columns_ddl(GROWING_CONDITIONS, 'double')}", rows
    )
    return Adviser(
        conditions_df, open_state_table(spark, farm.data_dir, farm.output), farm.output
    )


def run_closed_loop(
    spark, farm: LiveFarm, polls: list[dict], readings: list[dict]
) -> list[tuple]:
    farm.deliver("crop_selections", polls)
    farm.deliver("sensor_readings", readings)
    table_names = ("crop_selections", "sensor_readings")
    input_streams = (stream_table(spark, farm.data_dir, name) for name in table_names)
    states_df = read_table(spark, farm.data_dir, "tray_states")
    result_df = close_the_loop(
        *input_streams, create_adviser(spark, farm), states_df, farm.output
    ).catch_up()
    return sorted(
        result_df.select("period", "poll_id", "n_steps", "error_sum").collect()
    )


@pytest.fixture
def farm(spark, tmp_path) -> LiveFarm:
    """Create a one-tray farm with a stored setpoint of 20 degrees and two empty input streams."""
    source_dir = write_tables(tmp_path / "source", tray_states=[state(20)])
    return LiveFarm(tmp_path, source_dir, ["crop_selections", "sensor_readings"])


def test_relay_commands_match_reference_on_sample_tables(spark, small_farm):
    assert_rows_equal(
        collect_rows(relay_commands(spark, small_farm)),
        compute_expected_commands(small_farm),
    )


@pytest.mark.usefixtures("tiny_slices")
def test_relay_commands_carry_clamped_error_sum_across_slices(spark, odd_farm):
    assert_rows_equal(
        collect_rows(relay_commands(spark, odd_farm)),
        compute_expected_commands(odd_farm),
    )


def test_duty_cycle_is_time_weighted_without_integral_windup(spark, tmp_path):
    # The error sum is clamped at 20, so 22 degrees gives -1.6 + 0.9 and stops the heater at once.
    cold_readings = [reading(seconds, 0, lux=100) for seconds in (0, 1, 2, 3)]
    readings = [*cold_readings, reading(900, 22), reading(4500, 22, lux=20_000)]
    data_dir = write_tables(tmp_path, sensor_readings=readings, tray_states=[state(20)])
    duty_cycles = {
        (row["actuator"], row["hour_start"].hour): (row["seconds"], row["duty"])
        for row in collect_rows(actuator_duty_cycles(spark, data_dir))
    }
    assert duty_cycles == {
        ("heater", 0): (3600, 0.25),
        ("heater", 1): (900, 0),
        ("fan", 0): (3600, 0.75),
        ("fan", 1): (900, 1),
        ("grow_light", 0): (3600, 1),
        ("grow_light", 1): (900, 1),
    }


def test_setpoint_update_preserves_earlier_errors(spark, farm):
    for seconds, setpoint in ((0, 20), (10, 30)):
        states_df = spark.createDataFrame(
            make_arrow_table("tray_states", [state(setpoint)])
        )
        farm.deliver("sensor_readings", [reading(seconds, 18)])
        readings_df = stream_table(spark, farm.data_dir, "sensor_readings")
        result_df = run_controller(
            readings_df, lambda states_df=states_df: states_df, farm.output
        ).catch_up()
    assert result_df.select("setpoint", "n_steps", "error", "error_sum").first() == (
        30,
        2,
        12,
        14,
    )


def test_manual_setpoint_persists_until_crop_changes(spark, farm):
    state_table = open_state_table(spark, farm.data_dir, farm.output)

    def publish_and_read_setpoint(*polls: dict) -> float:
        farm.deliver("crop_selections", list(polls))
        selections_df = stream_table(spark, farm.data_dir, "crop_selections")
        publish_advice(
            selections_df, create_adviser(spark, farm), farm.output
        ).catch_up()
        return state_table.read().first().ai_output.suggested_conditions.temperature

    assert publish_and_read_setpoint(poll(10, "rice")) == 25
    state_table.upsert(
        spark.createDataFrame(make_arrow_table("tray_states", [state(19)]))
    )
    assert (
        publish_and_read_setpoint(
            poll(10, "rice"), poll(20, "rice"), poll(30, "unknown")
        )
        == 19
    )
    assert publish_and_read_setpoint(poll(9000, "maize")) == 30


def test_late_arriving_crop_change_affects_only_errors_from_its_event_time(spark, farm):
    run_batch = partial(run_closed_loop, spark, farm)
    readings = [reading(seconds, 18) for seconds in (-100, 100, 200, 300)]
    assert run_batch([poll(200, "rice")], readings) == [
        (0, None, 2, 4),
        (1, 200, 2, 18),
    ]
    late_polls = [poll(50, "rice"), poll(400, "maize"), poll(500, "unknown")]
    revised_periods = run_batch(late_polls, readings[-1:])
    assert revised_periods == [(0, None, 1, 2), (1, 50, 3, 23), (2, 400, 0, None)]


def test_closed_loop_prunes_hour_partitions_before_current_batch(
    spark, farm, monkeypatch
):
    readings = [
        reading(100, 19),
        reading(3700, 18),
        reading(7300, 17),
        reading(10_900, 16),
    ]
    assert run_closed_loop(spark, farm, [], readings) == [(0, None, 4, 1 + 2 + 3 + 4)]

    loaded_paths = []
    original_load = DataFrameReader.load

    def recording_load(reader, paths, *args):
        loaded_paths.extend(paths)
        return original_load(reader, paths, *args)

    monkeypatch.setattr(DataFrameReader, "load", recording_load)
    revised_periods = run_closed_loop(
        spark, farm, [poll(7250, "rice")], [reading(14_500, 15)]
    )
    assert revised_periods == [(0, None, 2, 1 + 2), (1, 7250, 3, 1 + 2 + 8 + 9 + 10)]
    loaded_hours = {
        int(path.split("_hour=")[1]) for path in loaded_paths if "_hour=" in path
    }
    assert min(loaded_hours) == at(7250).timestamp() // 3600

    extended_periods = run_closed_loop(spark, farm, [], [reading(90_000, 24)])
    assert extended_periods == [revised_periods[0], (1, 7250, 4, 30 + 1)]


def test_closed_loop_matches_reference_after_batch_replay(spark, small_farm, tmp_path):
    live_farm = LiveFarm(tmp_path, small_farm, ["crop_selections", "sensor_readings"])
    live_farm.run_in_parts(spark, streams.closed_loop_control)
    live_farm.crash_before_last_commit()
    result = collect_rows(
        streams.closed_loop_control(spark, live_farm.data_dir, live_farm.output)
    )

    crop_setpoints = {
        (row["crop"], row["variable"]): row["setpoint"] for row in result if row["crop"]
    }
    known_crops = {row["label"] for row in read_stored_rows(small_farm, "crop_samples")}
    polls = {
        row["poll_id"]: row for row in read_stored_rows(small_farm, "crop_selections")
    }
    crop_changes = defaultdict(list)
    selected_crops = {}
    stored_setpoints = read_setpoints(small_farm)
    for row in sorted(polls.values(), key=lambda row: (row["ts"], row["poll_id"])):
        if (crop := row["selected_crop"]) and crop != selected_crops.get(
            row["tray_id"]
        ):
            selected_crops[row["tray_id"]] = crop
            crop_changes[row["tray_id"]] += [(row["ts"], row["poll_id"], crop)] * (
                crop in known_crops
            )

    expected = []
    tray_ids = {*crop_changes, *(tray_id for tray_id, _ in stored_setpoints)}
    for variable in GROWING_CONDITIONS:
        series = read_valid_series(small_farm, variable)
        for tray_id in tray_ids:
            boundaries = [(at(-1e9), None, None), *crop_changes[tray_id], (at(1e9),)]
            error_sum = 0
            for period, ((start, poll_id, crop), (end, *_)) in enumerate(
                pairwise(boundaries)
            ):
                setpoint = (
                    crop_setpoints[crop, variable]
                    if crop
                    else stored_setpoints.get((tray_id, variable))
                )
                if setpoint is None:
                    continue
                errors = [
                    setpoint - row[variable]
                    for row in series[tray_id]
                    if start <= row["ts"] < end
                ]
                error_sum += sum(errors)
                final_state = None, None, None
                if errors:
                    final_state = (
                        errors[-1],
                        error_sum,
                        0.8 * errors[-1] + 0.05 * error_sum,
                    )
                values = (
                    tray_id,
                    period,
                    variable,
                    poll_id,
                    crop,
                    setpoint,
                    len(errors),
                    *final_state,
                )
                expected.append(dict(zip(result[0], values, strict=True)))
    assert_rows_equal(result, expected, tolerance=1e-7)
