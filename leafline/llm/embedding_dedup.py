"""Exact near-duplicate detection for embeddings, using tiled comparison in principal-axis order.

A PCA rotation preserves cosine similarity and concentrates variance in the leading dimensions.
Vectors are sorted along the first axis and split into blocks, and only blocks close enough on that
axis are paired into a tile. Within a tile, dot products accumulate a few dimensions at a time. The
product of the suffix norms bounds the remainder, and a vector is pruned once none of its pairs can
reach the threshold. Tiles return link counts and a spanning forest instead of all matching pairs.
"""

import math
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, expr, mode, size

from leafline.llm.components import UnionFind, connected_components
from leafline.llm.prefix_sums import with_prefix_sum
from leafline.llm.vectors import VALID_EMBEDDING_PREDICATE, cosine_similarity, unit
from leafline.operators.batches import to_matrix, tree_aggregate
from leafline.operators.repeats import deduplicate_by_key
from leafline.operators.skew import salted_join
from leafline.session import get_parallelism
from leafline.workspace import checkpoint

_GROUP_KEYS = ["label", "dims"]
_LINKS_SCHEMA = "node bigint, other bigint, links bigint"
_MIN_BLOCK_ROWS = 2048
_PANEL_ROWS = 512
_PRUNING_STAGES = 4
# Far larger than floating-point error, so rounding cannot prune a true match.
_BOUND_TOLERANCE = 1e-9


class Panel(NamedTuple):
    """Consecutive rows of a tile: row indices, vectors, rotated stages and suffix norms."""

    places: np.ndarray
    vectors: np.ndarray
    stages: list[np.ndarray]
    suffix_norms: np.ndarray

    @classmethod
    def of(cls, indices: np.ndarray, vectors: np.ndarray, axes: np.ndarray) -> "Panel":
        """Rotate ``vectors`` and split their dimensions into pruning stages."""
        stages = np.array_split(
            _project_onto_axes(vectors, axes), _PRUNING_STAGES, axis=1
        )
        sq_norms = np.array(
            [(stage**2).sum(axis=1) for stage in stages[1:]] + [0 * indices]
        )
        return cls(
            indices, vectors, stages, np.sqrt(np.cumsum(sq_norms[::-1], axis=0)[::-1])
        )


def find_near_duplicate_embeddings(
    embeddings: DataFrame, threshold: float = 0.98, block_values: int = 1 << 21
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for rows of (vec_id, embedding, label).

    Two vectors are linked if they have the same label and dimension, and are either identical or
    have a cosine similarity of at least ``threshold``. ``component_id`` is the smallest id in the
    connected component. Rows are never linked if the label is null, or if the vector is null,
    empty, zero or contains a null or non-finite value.

    Rows are deduplicated by id, null ids are dropped, and other columns are ignored. Each task
    holds two blocks of at most ``block_values`` values.
    """
    deduped = deduplicate_by_key(
        embeddings.select("vec_id", "label", "embedding"), "vec_id"
    )
    is_valid = expr(f"label IS NOT NULL AND {VALID_EMBEDDING_PREDICATE}")
    grouped = deduped.filter(is_valid).groupBy("label", "embedding")
    points = checkpoint(
        grouped.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    edges = checkpoint(_compare_tiles(points, threshold, block_values))
    components = (
        points.join(
            edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(connected_components(edges), "node", "left")
        .selectExpr(
            "label",
            "embedding",
            "coalesce(links, 0) + copies - 1 AS n_links",
            "coalesce(component, node) AS component_id",
        )
    )
    valid = salted_join(
        deduped.filter(is_valid), components, ["label", "embedding"], "vec_id"
    )
    invalid = deduped.filter(~is_valid).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    result = invalid.union(valid.select(*invalid.columns))
    return result.selectExpr("*", "vec_id = component_id AS kept")


def principal_axes(points: DataFrame) -> np.ndarray:
    """Return the principal axes as columns, in order of decreasing variance.

    The axes are computed from the normalised vectors of the most common dimension.
    """

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            vectors = unit(to_matrix(batch["embedding"]))
            yield len(vectors), vectors.sum(axis=0), vectors.T @ vectors

    dims = points.agg(mode(size("embedding"), True)).first()[0]
    if dims is None:
        return np.empty((0, 0))
    fit_df = points.filter(size("embedding") == dims).select("embedding")
    count, sums, products = tree_aggregate(
        fit_df, fit_df.rdd.getNumPartitions(), compute_moments
    )
    return (
        np.linalg.eigh(products - np.outer(sums, sums) / count)
        .eigenvectors[:, ::-1]
        .copy()
    )


def find_similar_rows(
    left: Panel, right: Panel, threshold: float
) -> tuple[np.ndarray, ...] | None:
    """Return each panel's unpruned row indices and a match mask, or None if all are pruned."""
    rows = np.arange(len(left.places))
    columns = np.arange(len(right.places))
    dots = 0.0
    for stage in range(_PRUNING_STAGES):
        dots = dots + left.stages[stage][rows] @ right.stages[stage][columns].T
        suffix_bound = np.outer(
            left.suffix_norms[stage, rows], right.suffix_norms[stage, columns]
        )
        candidates = dots + suffix_bound >= threshold - _BOUND_TOLERANCE
        if left is right:
            candidates &= rows[:, None] < columns
        active = candidates.any(axis=1), candidates.any(axis=0)
        rows = rows[active[0]]
        columns = columns[active[1]]
        dots = dots[np.ix_(*active)]
        if not len(rows):
            return None
    links = cosine_similarity(left.vectors[rows], right.vectors[columns]) >= threshold
    return left.places[rows], right.places[columns], links & candidates[np.ix_(*active)]


def _project_onto_axes(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Normalise ``vectors`` and project them onto ``axes``.

    Vectors of a different dimension are only normalised, which still gives exact results.
    """
    return unit(vectors) @ axes if vectors.shape[1] == len(axes) else unit(vectors)


def _compare_tiles(points: DataFrame, threshold: float, block_values: int) -> DataFrame:
    """Return each linked vector's root and link count per tile, as (node, other, links)."""
    axes = principal_axes(points)
    # The distance between two linked unit vectors bounds their difference on any axis.
    radius = math.sqrt(max(0.0, 2 - 2 * threshold) + _BOUND_TOLERANCE)

    @arrow_udf("double")
    def project_first_axis(vectors: pa.Array) -> pa.Array:
        dims = vectors.value_lengths().to_numpy()
        values = np.empty(len(vectors))
        for mask in (dims == length for length in np.unique(dims)):
            values[mask] = _project_onto_axes(
                to_matrix(vectors.filter(mask)), axes[:, :1]
            )[:, 0]
        return pa.array(values)

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("place")
        nodes, copies, projections = (
            tile[name].to_numpy() for name in ("node", "copies", "lead")
        )
        vectors = to_matrix(tile["embedding"])
        blocks = tile["block"].to_numpy()
        first = tile["first"][0].as_py()
        second = tile["second"][0].as_py()
        panels = {block: [] for block in (first, second)}
        for block, block_panels in panels.items():
            block_indices = np.flatnonzero(blocks == block)
            for start in range(0, len(block_indices), _PANEL_ROWS):
                indices = block_indices[start : start + _PANEL_ROWS]
                block_panels.append(
                    Panel.of(indices, vectors[indices[0] : indices[-1] + 1], axes)
                )

        n_links = np.zeros(len(nodes), int)
        forest = UnionFind(len(nodes))
        for left, right in product(panels[first], panels[second]):
            out_of_range = (
                projections[right.places[0]] - projections[left.places[-1]] > radius
            )
            if out_of_range or right.places[0] < left.places[0]:
                continue
            if matches := find_similar_rows(left, right, threshold):
                rows, columns, links = matches
                n_links[rows] += links @ copies[columns]
                n_links[columns] += copies[rows] @ links
                i, j = np.nonzero(
                    links & (forest.roots(rows)[:, None] != forest.roots(columns))
                )
                forest.link(rows[i], columns[j])
        edges = pa.table(
            {"node": nodes, "other": nodes[forest.roots()], "links": n_links}
        )
        return edges.filter(n_links > 0)

    sized = points.withColumns(
        {"node": col("node").cast("bigint"), "dims": size("embedding")}
    )
    projected = sized.withColumn("lead", project_first_axis("embedding"))
    tiles = _replicate_to_tiles(projected, points.count(), radius, block_values)
    return tiles.groupBy(*_GROUP_KEYS, "first", "second").applyInArrow(
        compare_tile, _LINKS_SCHEMA
    )


def _replicate_to_tiles(
    points: DataFrame, n_points: int, radius: float, block_values: int
) -> DataFrame:
    """Replicate each vector to every tile (first, second) that includes its block."""
    rows_per_task = max(
        _MIN_BLOCK_ROWS, n_points // get_parallelism(points.sparkSession)
    )
    block_rows = f"greatest(1, least({rows_per_task}, {block_values} DIV dims))"
    ranked = with_prefix_sum(points, _GROUP_KEYS, ["lead", "node"], "1", "place")
    blocked = checkpoint(ranked.selectExpr("*", f"place DIV {block_rows} AS block"))
    bounds = F.min("lead").alias("low"), F.max("lead").alias("high")
    block_ranges = blocked.groupBy(*_GROUP_KEYS, "block").agg(*bounds)
    # Sweep-line events on the first axis: each block's bounds, and those bounds widened by radius.
    events = block_ranges.selectExpr(
        *_GROUP_KEYS,
        "block",
        f"stack(4, low - {radius}D, 0, low, 1, high, 1, high + {radius}D, 2) AS (lead, kind)",
    )
    window = Window.partitionBy(*_GROUP_KEYS)
    block_id = expr("if(kind = 1, block, NULL)")
    candidate_ranges = (
        events.withColumn(
            "ahead", F.min(block_id).over(window.orderBy(desc("lead"), desc("kind")))
        )
        .withColumn("behind", F.max(block_id).over(window.orderBy("lead", "kind")))
        .groupBy(*_GROUP_KEYS, "block")
        .agg(F.min("ahead").alias("lowest"), F.max("behind").alias("highest"))
    )
    return (
        blocked.join(candidate_ranges, [*_GROUP_KEYS, "block"])
        .selectExpr("*", "explode(sequence(lowest, highest)) AS partner")
        .selectExpr(
            "*", "least(block, partner) AS first", "greatest(block, partner) AS second"
        )
    )
