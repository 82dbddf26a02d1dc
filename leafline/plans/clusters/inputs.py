"""Readers for the embeddings and reviewed clusters used by the jobs in this package."""

from pyspark.sql import DataFrame, SparkSession

from leafline.domain import EMBEDDING_SIZE
from leafline.functions.scores import has_finite_values
from leafline.operators.assignments import one_cluster_per_image
from leafline.operators.points import Points
from leafline.operators.scaling import standardise_points
from leafline.sources.tables import read_table
from leafline.workspace import checkpoint

IS_VALID_EMBEDDING = has_finite_values("embedding", EMBEDDING_SIZE)


def read_valid_embeddings(spark: SparkSession, data_dir: str) -> Points:
    """Read the complete, finite embeddings, unscaled, with their ``image_path``."""
    embeddings = read_table(spark, data_dir, "leaf_embeddings")
    return Points(
        embeddings.filter(IS_VALID_EMBEDDING).select("image_path", "embedding")
    )


def read_reviewed_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cluster assignments, deduplicated to one ``cluster_id`` per image."""
    return one_cluster_per_image(read_table(spark, data_dir, "cluster_assignments"))


def read_cluster_members(
    spark: SparkSession, data_dir: str, how: str = "inner"
) -> Points:
    """Standardise all valid embeddings, then join them to their ``cluster_id``."""
    points = standardise_points(read_valid_embeddings(spark, data_dir))
    return points.over(
        points.rows.join(read_reviewed_clusters(spark, data_dir), "image_path", how)
    )


def read_checkpointed_members(
    spark: SparkSession, data_dir: str, how: str = "inner"
) -> Points:
    """Checkpoint the result of ``read_cluster_members`` for jobs that make multiple passes."""
    members = read_cluster_members(spark, data_dir, how)
    return members.over(checkpoint(members.rows))
