"""Per-batch similarities and contrastive loss for stored pairs of image views.

A batch normally fits in one tile. Oversized batches are split across tiles with the same results.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from leafline.domain import CONTRASTIVE_TEMPERATURE, PROJECTION_SIZE
from leafline.functions.geometry import l2_normalise
from leafline.functions.scalars import exprs
from leafline.functions.scores import has_finite_values
from leafline.operators.batches import to_matrix
from leafline.operators.small_tables import materialise_lookup
from leafline.operators.tiles import map_tiles


def compute_view_similarities(
    images_df: DataFrame,
    temperature: float = CONTRASTIVE_TEMPERATURE,
    block_size: int = 256,
) -> DataFrame:
    """Return one row per off-diagonal entry of each batch's similarity matrix."""

    def compute_entries(block: pa.Table, other_block: pa.Table) -> dict:
        similarity = _compute_similarity(block, other_block, temperature)
        row_indices, col_indices = np.nonzero(similarity > -np.inf)
        paths, sides = _get_view_ids(block, row_indices)
        other_paths, other_sides = _get_view_ids(other_block, col_indices)
        return {
            "batch_id": pa.repeat(block["batch_id"][0], len(row_indices)),
            "image_path": paths,
            "side": sides,
            "other_path": other_paths,
            "other_side": other_sides,
            "similarity": similarity[row_indices, col_indices],
            "is_positive": (np.abs(row_indices - col_indices) == block.num_rows)
            & (other_block is block),
        }

    schema = (
        "batch_id long, image_path string, side string, other_path string, other_side string, "
        "similarity double, is_positive boolean"
    )
    return _map_batch_tiles(images_df, block_size, compute_entries, schema)


def compute_batch_losses(
    images_df: DataFrame,
    temperature: float = CONTRASTIVE_TEMPERATURE,
    block_size: int = 1024,
) -> DataFrame:
    """Compute the mean NT-Xent loss per batch, with each image's two views as a positive pair."""
    max_similarity = 1 / temperature

    def compute_partial_sums(block: pa.Table, other_block: pa.Table) -> dict:
        # Subtract the maximum possible similarity so that exp() cannot overflow.
        similarity = (
            _compute_similarity(block, other_block, temperature) - max_similarity
        )
        sum_exp_a, sum_exp_b = np.exp(similarity).sum(axis=1).reshape(2, -1)
        positive_logits = (
            similarity.diagonal(block.num_rows)
            if other_block is block
            else 0 * sum_exp_a
        )
        return {
            "batch_id": block["batch_id"],
            "image_path": block["image_path"],
            "mass_a": sum_exp_a,
            "mass_b": sum_exp_b,
            "partner": positive_logits,
        }

    schema = (
        "batch_id long, image_path string, mass_a double, mass_b double, partner double"
    )
    image_loss_expr = (
        "greatest((ln(sum(mass_a)) + ln(sum(mass_b))) / 2 - sum(partner), 0) AS loss"
    )
    return (
        _map_batch_tiles(images_df, block_size, compute_partial_sums, schema)
        .groupBy("batch_id", "image_path")
        .agg(*exprs(image_loss_expr))
        .groupBy("batch_id")
        .agg(*exprs("count(*) AS n_images", "avg(loss) AS loss"))
    )


def _map_batch_tiles(
    images_df: DataFrame,
    block_size: int,
    process_pair: Callable[[pa.Table, pa.Table], dict],
    schema: str,
) -> DataFrame:
    """Split each batch's valid images into blocks and call ``process_pair`` per ordered pair."""

    def process_tile(left: pa.Table, right: pa.Table | None) -> Iterator[dict]:
        if right is None:
            yield process_pair(left, left)
        else:
            yield process_pair(left, right)
            yield process_pair(right, left)

    has_valid_views = " AND ".join(
        has_finite_values(view, PROJECTION_SIZE) for view in ("view_a", "view_b")
    )
    views_df = images_df.select("batch_id", "image_path", "view_a", "view_b")
    valid_df = views_df.filter(f"batch_id IS NOT NULL AND {has_valid_views}")
    oversized_batches_df = materialise_lookup(
        valid_df.groupBy("batch_id").count().filter(f"count > {block_size}")
    )
    with_counts_df = valid_df.join(oversized_batches_df, "batch_id", "left")
    n_blocks_expr = f"ceil(coalesce(count, 1) / {block_size})"
    return map_tiles(
        with_counts_df, ["batch_id"], "image_path", n_blocks_expr, process_tile, schema
    )


def _compute_similarity(
    block: pa.Table, other_block: pa.Table, temperature: float
) -> np.ndarray:
    """Compute temperature-scaled cosine similarities of views, masking self-pairs with -inf."""
    views = _normalise_views(block)
    if other_block is not block:
        return views @ _normalise_views(other_block).T / temperature
    similarity = views @ views.T / temperature
    np.fill_diagonal(similarity, -np.inf)
    return similarity


def _normalise_views(block: pa.Table) -> np.ndarray:
    """Return a block's L2-normalised views, with ``view_a`` stacked above ``view_b``."""
    return l2_normalise(
        np.vstack([to_matrix(block["view_a"]), to_matrix(block["view_b"])])
    )


def _get_view_ids(
    block: pa.Table, view_indices: np.ndarray
) -> tuple[pa.ChunkedArray, pa.Array]:
    side_indices, image_indices = np.divmod(view_indices, block.num_rows)
    return block["image_path"].take(image_indices), pa.array(["a", "b"]).take(
        side_indices
    )
