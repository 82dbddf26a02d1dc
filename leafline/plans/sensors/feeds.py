"""Jobs for sensor ingestion, data quality checks and feed monitoring."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from leafline.operators import readings
from leafline.operators.diagnosis import filter_valid_results
from leafline.sources.serial_lines import (
    select_accepted_readings,
    select_malformed_lines,
    parse_lines,
)
from leafline.sources.tables import FEED_IDS, read_table, write_table
from leafline.sources.versioned import VersionedTable
from leafline.workspace import checkpoint, resolve_output_folder


def sensor_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw JSON lines into typed readings, replacing invalid values with null.

    Appends accepted lines to the ``readings`` table and malformed ones to ``quarantine``. Lines
    already loaded are skipped, so the job is idempotent. Returns the status of every line.
    """
    output = resolve_output_folder(spark, output_dir)
    lines = read_table(spark, data_dir, "sensor_lines")
    parsed = checkpoint(parse_lines(lines).dropDuplicates(["line_id"]))
    dfs_by_table = {
        "readings": select_accepted_readings(parsed),
        "quarantine": select_malformed_lines(parsed),
    }
    for name, df in dfs_by_table.items():
        table = VersionedTable(spark, f"{output}/{name}")
        table.append(
            df.join(table.read(), "line_id", "left_anti") if table.exists() else df
        )
    return parsed.drop("payload")


def validate_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Null out invalid sensor values so they cannot reach downstream models or controllers.

    Writes the ``validated_readings`` table.
    """
    validated = readings.nullify_invalid_values(
        read_table(spark, data_dir, "sensor_readings")
    )
    return write_table(
        validated, f"{resolve_output_folder(spark, output_dir)}/validated_readings"
    )


def limit_breach_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count breaches of each condition's growing limits per tray and hour."""
    return readings.count_hourly_breaches(
        read_table(spark, data_dir, "sensor_readings")
    )


def packet_loss_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly packet loss rate per node, accounting for restarts and retransmissions."""
    return readings.compute_hourly_packet_loss(
        read_table(spark, data_dir, "sensor_readings")
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than 90 seconds in each tray's sensor and camera feeds."""
    sensor = read_table(spark, data_dir, "sensor_readings")
    camera = filter_valid_results(read_table(spark, data_dir, "vision_results"))
    return readings.find_feed_gaps(
        sensor.selectExpr("tray_id", "'sensor' AS feed", "ts").union(
            camera.selectExpr("tray_id", "'camera' AS feed", "ts")
        )
    )


def feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly arrival latency per feed and count rows that miss their 30-second cycle."""
    arrivals = (
        read_table(spark, data_dir, name).selectExpr(
            f"'{name}' AS feed", f"{id_column} AS row_id", "ts", "received_at"
        )
        for name, id_column in FEED_IDS.items()
    )
    return readings.compute_hourly_latency(reduce(DataFrame.union, arrivals))
