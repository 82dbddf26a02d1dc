"""Shared folder for checkpoints and default job output.

Everything is written to storage shared by all executors, so executor loss causes no data loss.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from leafline.session import runs_locally

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``, ready for checkpoints.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not configured_dir and not runs_locally(spark):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="leafline-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new path in the shared folder."""
    return output_dir.rstrip("/") if output_dir else new_folder(spark, "output")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` in the shared folder and truncate their lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Lineage is kept, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
