"""Jobs for sensor-only diagnosis and sensor-camera fusion."""

from pyspark.sql import DataFrame, SparkSession

from leafline.functions.scores import argmax, is_valid_class_id
from leafline.operators import diagnosis
from leafline.operators.readings import deduplicate_readings
from leafline.sources.tables import read_table


def sensor_gate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose plant stress from each reading by mapping its limit breaches to class scores."""
    scored = diagnosis.with_breach_scores(
        deduplicate_readings(read_table(spark, data_dir, "sensor_readings"))
    )
    return scored.selectExpr(
        "reading_id", "tray_id", "n_breaches", "gate", f"{argmax('gate')} AS class_id"
    )


def asof_sensor_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join camera results to each condition's latest valid value in the preceding minute."""
    results = read_table(spark, data_dir, "vision_results").select(
        "result_id", "tray_id", "ts"
    )
    readings = read_table(spark, data_dir, "sensor_readings")
    return diagnosis.with_recent_conditions(results, "result_id", readings)


def fuse_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuse camera and sensor gate scores with 70/30 weights, or use whichever is available."""
    results = read_table(spark, data_dir, "vision_results").drop("received_at")
    readings = read_table(spark, data_dir, "sensor_readings")
    fused = diagnosis.diagnose(
        diagnosis.with_recent_reading(results, "result_id", readings)
    )
    return fused.select(
        "result_id", "tray_id", "reading_id", "mode", "scores", "class_id"
    )


def evaluate_sensor_fusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate fused, camera-only and sensor-only diagnoses per class against inspector labels."""
    images = read_table(spark, data_dir, "leaf_embeddings").filter(
        is_valid_class_id("health_class")
    )
    return diagnosis.compare_sources(
        images.select("image_path", "tray_id", "ts", "health_class").dropna(),
        read_table(spark, data_dir, "vision_results"),
        read_table(spark, data_dir, "sensor_readings"),
    )
