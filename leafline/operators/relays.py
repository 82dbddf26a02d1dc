"""Relay on/off commands from a PI controller with anti-windup (a clamped error sum).

A running sum that is clamped after every step cannot be expressed as a window function. However,
each step is a clamp map ``x -> clip(x + shift, low, high)``, and such maps are closed under
composition. Each slice of a hot tray therefore reduces to a single map, and a prefix scan over
those maps gives each slice its initial error sum.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, max_by, struct
from pyspark.sql.pandas.types import to_arrow_schema

from leafline.functions.scalars import (
    double,
    exprs,
    floor_time,
    unpivot_variables,
    seconds_between,
)
from leafline.functions.sensors import valid_or_null
from leafline.operators.control import get_published_setpoints, response
from leafline.operators.ordered import OrderedGroups, next_non_null, previous_non_null
from leafline.operators.readings import READING_ORDER
from leafline.operators.skew import salted_join
from leafline.workspace import checkpoint

LUX_SETPOINT = 15_000.0
# The variable that each relay raises (1) or lowers (-1).
ACTUATORS = {
    "heater": ("temperature", 1),
    "fan": ("temperature", -1),
    "pump": ("humidity", 1),
    "grow_light": ("lux", 1),
}
# Responses within the dead band are rounding noise and do not turn a relay on.
_DEAD_BAND = 1e-6
_LOOP_KEY = ["tray_id", "variable"]
_CLAMP_MAP_COLUMNS = ("shift", "low", "high")


def compute_switch_events(
    readings: DataFrame, states: DataFrame, lux_setpoint: float
) -> DataFrame:
    """Return one row per relay state change, with its reading and the time until the next one."""
    responses, loop_groups = _compute_responses(readings, states, lux_setpoint)
    relay_states = _compute_relay_states(
        loop_groups.scan(responses, earlier=previous_non_null("response"))
    )
    switches = checkpoint(
        relay_states.where(f"is_on <> (sign * coalesce(earlier, 0) > {_DEAD_BAND})")
    )
    actuator_groups = OrderedGroups(switches, ["tray_id", "actuator"], READING_ORDER)
    held_seconds = f"{seconds_between('ts', 'until')} AS held_seconds"
    return actuator_groups.scan(switches, until=next_non_null("ts")).selectExpr(
        "reading_id", "actuator", "tray_id", "ts", "is_on", "response", held_seconds
    )


def compute_duty_cycles(
    readings: DataFrame, states: DataFrame, lux_setpoint: float
) -> DataFrame:
    """Compute the seconds under control, seconds on and duty cycle per tray, hour and relay.

    A relay holds its state from one valid reading of its variable until the next.
    """
    responses, loop_groups = _compute_responses(readings, states, lux_setpoint)
    hour_starts = f"explode(sequence({floor_time('ts', 3600)}, until, INTERVAL 1 HOUR)) AS hour_start"
    start = "greatest(ts, hour_start)"
    end = "least(until, hour_start + INTERVAL 1 HOUR)"
    return (
        _compute_relay_states(loop_groups.scan(responses, until=next_non_null("ts")))
        .selectExpr("*", hour_starts)
        .selectExpr("*", f"{seconds_between(start, end)} AS seconds")
        .where("seconds > 0")
        .groupBy("tray_id", "hour_start", "actuator")
        .agg(
            *exprs(
                "sum(seconds) AS seconds", "sum(if(is_on, seconds, 0)) AS on_seconds"
            )
        )
        .selectExpr("*", "on_seconds / seconds AS duty")
    )


def accumulate_clamp_maps(maps: np.ndarray) -> np.ndarray:
    """Compose each clamp map with all preceding ones (an inclusive prefix scan).

    ``maps`` has one column per map and three rows: shift, low and high.
    """
    maps, stride = maps.copy(), 1
    while stride < maps.shape[1]:
        shift, low, high = maps[:, stride:]
        shifted = maps[:, :-stride] + shift
        maps[:, stride:] = shifted[0], *np.clip(shifted[1:], low, high)
        stride *= 2
    return maps


def _compute_responses(
    readings: DataFrame, states: DataFrame, lux_setpoint: float
) -> tuple[DataFrame, OrderedGroups]:
    """Return the ``response`` for each valid value with a setpoint, and the per-loop ordering."""
    variables = dict(ACTUATORS.values())
    setpoints = {name: f"setpoints.{name}" for name in variables} | {
        "lux": double(lux_setpoint)
    }

    def build_clamp_map_sql(name: str) -> str:
        error = f"{setpoints[name]} - {valid_or_null(name)}"
        return f"{error} AS shift, -abs({setpoints[name]}) AS low, abs({setpoints[name]}) AS high"

    measurements = readings.select("tray_id", *READING_ORDER, *variables)
    with_setpoints = salted_join(
        measurements, get_published_setpoints(states), ["tray_id"], "reading_id"
    )
    steps = with_setpoints.selectExpr(
        "tray_id", *READING_ORDER, unpivot_variables(variables, build_clamp_map_sql)
    )
    steps = checkpoint(steps.where("shift IS NOT NULL").distinct())
    loop_groups = OrderedGroups(steps, _LOOP_KEY, READING_ORDER)
    error_sums = _with_error_sum(
        loop_groups.sliced(steps).withColumn("error", col("shift"))
    )
    responses = error_sums.selectExpr(
        *_LOOP_KEY, *READING_ORDER, f"{response('error')} AS response"
    )
    return checkpoint(responses), loop_groups


def _with_error_sum(sliced: DataFrame) -> DataFrame:
    def accumulate_by_key(
        df: DataFrame, keys: list[str], order_by: tuple[str, ...]
    ) -> DataFrame:
        output_schema = to_arrow_schema(df.schema)

        def accumulate_group(group: pa.Table) -> pa.Table:
            group = group.sort_by([(name, "ascending") for name in order_by])
            maps = dict(
                zip(
                    _CLAMP_MAP_COLUMNS,
                    accumulate_clamp_maps(
                        np.array(
                            [group[name].to_numpy() for name in _CLAMP_MAP_COLUMNS]
                        )
                    ),
                )
            )
            columns = [maps.get(name, group[name]) for name in group.column_names]
            return pa.table(columns, schema=output_schema)

        return df.groupBy(*keys).applyInArrow(accumulate_group, df.schema)

    slice_key = [*_LOOP_KEY, "_slice"]
    last_values = (
        max_by(name, struct(*READING_ORDER)).alias(name) for name in _CLAMP_MAP_COLUMNS
    )
    slice_maps = (
        accumulate_by_key(sliced.where("_is_cut"), slice_key, READING_ORDER)
        .groupBy(*slice_key)
        .agg(*last_values)
    )
    end_sum = "least(greatest(shift, low), high)"
    start_sum = f"lag({end_sum}) OVER (PARTITION BY {', '.join(_LOOP_KEY)} ORDER BY _slice) AS start"
    # Safe to broadcast: one row per slice of a hot tray, and the number of slices is capped.
    slice_starts = broadcast(
        accumulate_by_key(slice_maps, _LOOP_KEY, ("_slice",)).selectExpr(
            *slice_key, start_sum
        )
    )
    error_sum = "least(greatest(coalesce(start, 0) + shift, low), high) AS error_sum"
    prefix_maps = accumulate_by_key(sliced, slice_key, READING_ORDER)
    return prefix_maps.join(slice_starts, slice_key, "left").selectExpr("*", error_sum)


def _compute_relay_states(responses: DataFrame) -> DataFrame:
    relay_structs = ", ".join(
        f"struct('{actuator}' AS actuator, '{variable}' AS steers, {sign} AS sign)"
        for actuator, (variable, sign) in ACTUATORS.items()
    )
    relay_responses = responses.selectExpr(
        "*", f"inline(array({relay_structs}))"
    ).where("steers = variable")
    return relay_responses.selectExpr("*", f"sign * response > {_DEAD_BAND} AS is_on")
