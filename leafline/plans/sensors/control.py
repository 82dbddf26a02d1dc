"""Jobs that replay the controller over stored readings and measure set-point tracking error."""

from pyspark.sql import DataFrame, SparkSession

from leafline.operators import control, relays
from leafline.sources.tables import read_table, write_table
from leafline.workspace import resolve_output_folder


def pi_control_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PI controller's error, cumulative error and output for each stored reading."""
    readings = read_table(spark, data_dir, "sensor_readings")
    return control.compute_control_history(
        readings, read_table(spark, data_dir, "tray_states")
    )


def crop_tracking_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tray's deviation from the set-points of the crop selected at the time."""
    return control.compute_tracking_error(
        read_table(spark, data_dir, "sensor_readings"),
        read_table(spark, data_dir, "crop_selections"),
        control.compute_setpoints_by_crop(read_table(spark, data_dir, "crop_samples")),
    )


def relay_commands(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lux_setpoint: float = relays.LUX_SETPOINT,
) -> DataFrame:
    """Derive on/off ``commands`` for the heater, fan, pump and grow light from stored readings.

    The cumulative error is clipped to the magnitude of the set-point. All relays are initially off.
    """
    readings = read_table(spark, data_dir, "sensor_readings")
    commands = relays.compute_switch_events(
        readings, read_table(spark, data_dir, "tray_states"), lux_setpoint
    )
    return write_table(commands, f"{resolve_output_folder(spark, output_dir)}/commands")


def actuator_duty_cycles(
    spark: SparkSession, data_dir: str, lux_setpoint: float = relays.LUX_SETPOINT
) -> DataFrame:
    """Compute each relay's duty cycle under ``relay_commands``, per tray and hour."""
    readings = read_table(spark, data_dir, "sensor_readings")
    return relays.compute_duty_cycles(
        readings, read_table(spark, data_dir, "tray_states"), lux_setpoint
    )
