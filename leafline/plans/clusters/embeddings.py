"""Standardisation, dimensionality reduction and contrastive evaluation of embeddings."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from leafline.functions.geometry import squared_norms
from leafline.operators import contrastive
from leafline.operators.scaling import PrincipalComponents, Scaler, standardise_points
from leafline.operators.small_tables import create_local_table
from leafline.plans.clusters.inputs import read_valid_embeddings
from leafline.sources.folders import Folder
from leafline.sources.tables import read_table
from leafline.workspace import resolve_output_folder


def embedding_scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each embedding dimension."""
    scaler = Scaler.fit(read_valid_embeddings(spark, data_dir))
    stats = enumerate(zip(scaler.mean, scaler.std, scaler.divisor))
    schema = "dim int, n_images long, mean double, std double, divisor double"
    return create_local_table(
        spark, schema, ((dim, scaler.count, *values) for dim, values in stats)
    )


def standardise_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each embedding dimension to mean 0 and variance 1."""
    return (
        standardise_points(read_valid_embeddings(spark, data_dir))
        .transformed("scaled")
        .drop("embedding")
    )


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the embedding variance explained by the first 50 principal components."""
    pca = PrincipalComponents.fit(read_valid_embeddings(spark, data_dir))
    stats = zip(pca.variances, pca.ratios, np.minimum(pca.ratios.cumsum(), 1))
    schema = "component int, explained_variance double, ratio double, cumulative_ratio double"
    return create_local_table(
        spark,
        schema,
        ((component, *values) for component, values in enumerate(stats, 1)),
    )


def pca_reduce_embeddings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reduce each embedding to 50 PCA scores and a ``residual`` (squared reconstruction error).

    Saves the scaling parameters and components as ``components.npz``.
    """
    points = read_valid_embeddings(spark, data_dir)
    pca = PrincipalComponents.fit(points)
    output_folder = Folder.at(spark, resolve_output_folder(spark, output_dir))
    output_folder.write_arrays("components.npz", pca.to_arrays())

    def project(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scores = vectors @ pca.axes
        return scores, np.maximum(squared_norms(vectors) - squared_norms(scores), 0)

    scaled = points.mapped(pca.scaler)
    return scaled.with_columns("scores array<double>, residual double", project).drop(
        "embedding"
    )


def batch_view_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the similarity of positive and negative view pairs in each contrastive batch."""
    return contrastive.compute_view_similarities(
        read_table(spark, data_dir, "leaf_embeddings")
    )


def contrastive_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure embedding quality by the contrastive loss of each batch of paired views."""
    return contrastive.compute_batch_losses(
        read_table(spark, data_dir, "leaf_embeddings")
    )
