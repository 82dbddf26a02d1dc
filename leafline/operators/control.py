"""Setpoints and proportional-integral (PI) control of tray growing conditions."""

from pyspark.sql import DataFrame

from leafline.domain import GROWING_CONDITIONS
from leafline.functions.scalars import (
    clip,
    double,
    exprs,
    finite_or_null,
    unpivot_variables,
)
from leafline.functions.sensors import limit_fields, valid_or_null
from leafline.operators.asof import asof_join
from leafline.operators.ordered import OrderedGroups, running_sum
from leafline.operators.quantiles import unpivot_finite_values, compute_medians
from leafline.operators.readings import READING_ORDER
from leafline.operators.selections import filter_crop_selections
from leafline.operators.small_tables import materialise_lookup

PROPORTIONAL_GAIN, INTEGRAL_GAIN = 0.8, 0.05


def response(
    error_col: str, kp: float = PROPORTIONAL_GAIN, ki: float = INTEGRAL_GAIN
) -> str:
    """Build the PI output expression from ``error_col`` and its running sum ``<error_col>_sum``."""
    return f"({double(kp)} * {error_col} + {double(ki)} * {error_col}_sum)"


def get_published_setpoints(states_df: DataFrame) -> DataFrame:
    """Return a ``setpoints`` struct per tray with a predicted crop; non-finite values are null."""
    fields = (
        f"{finite_or_null(f'ai_output.suggested_conditions.{name}')} AS {name}"
        for name in GROWING_CONDITIONS
    )
    with_prediction_df = states_df.filter("ai_output.predicted_crop <> ''")
    return with_prediction_df.selectExpr(
        "tray_id", f"struct({', '.join(fields)}) AS setpoints"
    )


def compute_control_history(
    readings_df: DataFrame,
    states_df: DataFrame,
    kp: float = PROPORTIONAL_GAIN,
    ki: float = INTEGRAL_GAIN,
) -> DataFrame:
    """Compute the error, running error sum and controller response per reading and condition."""
    unpivot_expr = unpivot_variables(
        GROWING_CONDITIONS,
        lambda name: f"tray_id, {name} AS error, {name}_sum AS error_sum",
    )
    errors_df = (
        _compute_errors(readings_df, states_df)
        .selectExpr("reading_id", unpivot_expr)
        .filter("error IS NOT NULL")
    )
    return errors_df.selectExpr("*", f"{response('error', kp, ki)} AS response")


def _compute_errors(readings_df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Compute each reading's error ``<name>`` and running sum ``<name>_sum`` per condition.

    The result is in wide format so all six sums share one sort before unpivoting adds rows.
    """
    error_exprs = {
        name: f"setpoints.{name} - {valid_or_null(name)}" for name in GROWING_CONDITIONS
    }
    running_sums = {
        f"{name}_sum": running_sum(error) for name, error in error_exprs.items()
    }
    tray_groups = OrderedGroups(readings_df, ["tray_id"], READING_ORDER)
    cumulative_df = tray_groups.scan(
        readings_df,
        drop_copies=True,
        per_key=get_published_setpoints(states_df),
        **running_sums,
    )
    aliased_errors = (f"{error} AS {name}" for name, error in error_exprs.items())
    return cumulative_df.selectExpr(
        "tray_id", *READING_ORDER, *aliased_errors, *running_sums
    )


def compute_median_setpoints(samples_df: DataFrame) -> DataFrame:
    """Compute the median per crop and condition, and clip it to the limits as the setpoint."""
    labelled_df = samples_df.filter("label <> ''").withColumnRenamed("label", "crop")
    crops_df = labelled_df.select("crop").distinct()
    limits_df = crops_df.selectExpr(
        "crop", unpivot_variables(GROWING_CONDITIONS, limit_fields)
    )
    medians_df = compute_medians(
        unpivot_finite_values(labelled_df, GROWING_CONDITIONS, ["crop"]),
        ["crop", "variable"],
    )
    return limits_df.join(medians_df, ["crop", "variable"], "left").selectExpr(
        "crop",
        "variable",
        "coalesce(n_values, 0) AS n_values",
        "median AS typical",
        "lo",
        "hi",
        f"{clip('median', 'lo', 'hi')} AS setpoint",
    )


def compute_setpoints_by_crop(samples_df: DataFrame) -> DataFrame:
    """Pivot ``compute_median_setpoints`` to one row per ``crop`` with a ``setpoints`` struct."""
    fields = (
        f"max(setpoint) FILTER (WHERE variable = '{name}') AS {name}"
        for name in GROWING_CONDITIONS
    )
    by_crop = compute_median_setpoints(samples_df).groupBy("crop")
    return by_crop.agg(*exprs(f"struct({', '.join(fields)}) AS setpoints"))


def compute_tracking_error(
    readings_df: DataFrame, selections_df: DataFrame, setpoints_df: DataFrame
) -> DataFrame:
    """Compute the mean and mean absolute setpoint error per tray, crop and condition.

    Each reading is attributed to the crop selected as of its timestamp.
    """
    measurements_df = readings_df.select("tray_id", *READING_ORDER, *GROWING_CONDITIONS)
    with_crop_df = asof_join(
        measurements_df,
        "reading_id",
        filter_crop_selections(selections_df),
        "poll_id",
        {"crop": "crop"},
    )
    unpivot_expr = unpivot_variables(
        GROWING_CONDITIONS,
        lambda name: f"setpoints.{name} AS setpoint, {valid_or_null(name)} AS value",
    )
    return (
        with_crop_df.join(materialise_lookup(setpoints_df), "crop")
        .selectExpr("tray_id", "crop", unpivot_expr)
        .selectExpr("*", "setpoint - value AS error")
        .filter("error IS NOT NULL")
        .groupBy("tray_id", "crop", "variable", "setpoint")
        .agg(
            *exprs(
                "count(*) AS n_values",
                "avg(error) AS mean_error",
                "avg(abs(error)) AS mean_abs_error",
            )
        )
    )
