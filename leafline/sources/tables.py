"""Schemas, batch and streaming readers, and writers for the farm's Parquet tables."""

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from leafline.domain import (
    GROWING_CONDITIONS,
    CROP_CATEGORICAL_FEATURES,
    CROP_NUMERIC_FEATURES,
    MEASUREMENTS,
)
from leafline.sources.folders import Folder

_PUBLISHED = "_PUBLISHED"


def build_columns_ddl(columns: Iterable[str], data_type: str) -> str:
    """Build a DDL schema string for columns that share a data type."""
    return ", ".join(f"{name} {data_type}" for name in columns)


_FEED_DDL = "tray_id bigint, ts timestamp, received_at timestamp"
_CONDITIONS_TYPE = f"struct<{build_columns_ddl(GROWING_CONDITIONS, 'double')}>"

SCHEMAS = {
    "sensor_readings": (
        f"reading_id bigint, {_FEED_DDL}, node_id bigint, boot_no int, seq int, "
        f"{build_columns_ddl(MEASUREMENTS, 'double')}"
    ),
    "sensor_lines": f"line_id bigint, {_FEED_DDL}, payload string",
    "vision_results": f"result_id bigint, {_FEED_DDL}, probs array<double>",
    "crop_selections": f"poll_id bigint, {_FEED_DDL}, selected_crop string",
    "camera_frames": (
        f"frame_id bigint, {_FEED_DDL}, height int, width int, pixels binary, health_class int"
    ),
    "tray_states": (
        "tray_id bigint, updated_at timestamp, available_crops array<string>, "
        f"selected_crop string, sensors {_CONDITIONS_TYPE}, "
        f"ai_output struct<predicted_crop string, suggested_conditions {_CONDITIONS_TYPE}>"
    ),
    "crop_samples": (
        f"sample_id bigint, label string, {build_columns_ddl(CROP_CATEGORICAL_FEATURES, 'string')}, "
        f"{build_columns_ddl(CROP_NUMERIC_FEATURES, 'double')}"
    ),
    "leaf_files": "path string, modified_at timestamp, content binary",
    "leaf_embeddings": (
        "image_path string, embedding array<float>, tray_id bigint, ts timestamp, "
        "health_class int, batch_id bigint, view_a array<float>, view_b array<float>"
    ),
    "cluster_assignments": "image_path string, cluster_id int",
    "eval_scores": (
        "score_id bigint, run_id bigint, split string, batch_no int, label int, "
        "cls_logits array<float>, fused_logits array<float>, intensity float"
    ),
    "training_log": (
        "run_id bigint, model string, epoch int, phase string, batch_no int, "
        "logged_at timestamp, loss double, correct int, total int"
    ),
}

# The deduplication key of each tray feed, used to identify redelivered rows.
FEED_IDS = {
    "sensor_readings": "reading_id",
    "sensor_lines": "line_id",
    "vision_results": "result_id",
    "crop_selections": "poll_id",
    "camera_frames": "frame_id",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be one file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a file stream, with at most ``files_per_batch`` files per micro-batch."""
    # The file source treats a plain path as a folder; a glob can also match a single file.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(pattern)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back to avoid recomputation.

    An existing table is never overwritten; the write fails instead.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_table(
    df: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> None:
    """Write ``df`` as plain Parquet to a staging folder, then move it to ``<output_dir>/<name>``.

    A previously published table is archived under ``<output_dir>/replaced``. If anything else
    exists at the target path, it is left untouched and ``FileExistsError`` is raised.
    """
    folder = Folder.at(df.sparkSession, output_dir)
    staging_name = f"{name}-{uuid.uuid4().hex}"
    if folder.exists(name) and not folder.exists(f"{name}/{_PUBLISHED}"):
        raise FileExistsError(f"{output_dir}/{name}")
    df.write.partitionBy(*partition_by).parquet(f"{output_dir}/{staging_name}")
    folder.write(f"{staging_name}/{_PUBLISHED}", b"")
    if folder.exists(name):
        folder.create("replaced")
        folder.rename(name, f"replaced/{staging_name}")
    folder.rename(staging_name, name)
