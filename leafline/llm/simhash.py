"""Near-duplicate detection using SimHash fingerprints and exact vantage-point tree search.

Fingerprints are deduplicated first, so exact duplicates share one point. The top levels of the
tree partition the points into overlapping shards, and each task continues the tree within its
shard. Tasks return a spanning forest to avoid emitting every pair in a near-duplicate cluster.
"""

import math
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, ceil, col, count

from leafline.llm.components import UnionFind, connected_components
from leafline.llm.vantage import ShardTree, find_pairs_within_radius
from leafline.operators.repeats import deduplicate_by_key
from leafline.operators.skew import salted_join
from leafline.operators.tiles import map_tiles
from leafline.session import get_parallelism
from leafline.workspace import checkpoint

HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1
_MIN_SHARD_POINTS = 1024
# Shard boundaries are fitted on a sample, which affects shard balance but never the result.
_SAMPLE_PER_SHARD = 64
_MAX_SAMPLE = 1 << 20


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of the full text as a 64-bit integer.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A bit is 1 if it is set in more
    than half of the shingles' XXH64 hashes. Text shorter than a shingle forms a single shingle,
    and null or blank text has fingerprint 0.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = (_simhash(text.as_py() or b"", shingle_words) for text in texts)
        return pa.array(np.fromiter(fingerprints, np.int64, len(texts)))

    return simhash(text.cast("binary"))


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_points: int = 1_000_000,
) -> DataFrame:
    """Cluster near-duplicate (doc_id, text) rows and return (doc_id, fingerprint, component_id).

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest id in the connected component. Null and blank texts share one component. Rows with a
    null id are dropped, the rest are deduplicated by id, and other columns are ignored. Each task
    holds at most about 2 * ``shard_points`` fingerprints.
    """
    texts_df = deduplicate_by_key(documents.select("doc_id", "text"), "doc_id")
    fingerprint_col = fingerprint(col("text"), shingle_words).alias("fingerprint")
    return link_fingerprints(
        texts_df.select("doc_id", fingerprint_col), max_distance, shard_points
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_points: int
) -> DataFrame:
    """Add ``component_id`` to (doc_id, fingerprint) rows. Ids must be unique."""
    fingerprints = checkpoint(fingerprints)
    points_df = checkpoint(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components_df = connected_components(
        _spanning_links(points_df, max_distance, shard_points)
    )
    component_ids_df = points_df.join(components_df, "node", "left").selectExpr(
        "fingerprint", "coalesce(component, node) AS component_id"
    )
    joined_df = salted_join(
        fingerprints, component_ids_df, ["fingerprint"], "doc_id", "inner"
    )
    return joined_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all columns."""
    documents = deduplicate_by_key(documents, "doc_id")
    components_df = group_near_duplicates(documents, shingle_words, max_distance)
    # Use a shuffle hash join to avoid sorting rows that carry the full text.
    canonical_ids_df = (
        components_df.filter("doc_id = component_id")
        .select("component_id")
        .hint("shuffle_hash")
    )
    return documents.join(
        canonical_ids_df,
        documents["doc_id"] == canonical_ids_df["component_id"],
        "semi",
    )


def _simhash(text: bytes, shingle_words: int) -> np.int64:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, int), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0]


def _spanning_links(points: DataFrame, radius: int, shard_points: int) -> DataFrame:
    """Return (node, other) edges that give the same components as all pairs within ``radius``."""

    def build_spanning_forest(
        block: pa.Table, other_block: pa.Table | None
    ) -> Iterator[dict]:
        tile = (
            block if other_block is None else pa.concat_tables([block, other_block])
        ).sort_by("node")
        nodes = tile["node"].to_numpy()
        forest = UnionFind(tile.num_rows)
        for left, right in find_pairs_within_radius(
            _fingerprints_as_uint64(tile), radius
        ):
            forest.link(left, right)
        roots = nodes[forest.roots()]
        yield {"node": nodes[nodes != roots], "other": roots[nodes != roots]}

    sharded_df = _assign_shards(points, radius, shard_points)
    # Tile clusters too dense for any vantage point to split. The broadcast has one row per leaf.
    block_counts_df = sharded_df.groupBy("shard").agg(
        ceil(count("*") / shard_points).alias("n_blocks")
    )
    joined_df = sharded_df.join(broadcast(block_counts_df), "shard")
    return map_tiles(
        joined_df,
        ["shard"],
        "node",
        "n_blocks",
        build_spanning_forest,
        "node bigint, other bigint",
    )


def _assign_shards(points: DataFrame, radius: int, shard_points: int) -> DataFrame:
    spark = points.sparkSession
    n_points = max(1, points.count())
    target_size = min(
        shard_points / 2, max(_MIN_SHARD_POINTS, n_points / get_parallelism(spark))
    )
    sample_modulus = math.ceil(
        max(target_size / _SAMPLE_PER_SHARD, n_points / _MAX_SAMPLE)
    )
    sample_df = points.filter(f"pmod(xxhash64(node), {sample_modulus}) = 0").select(
        "fingerprint"
    )
    sampled_fingerprints = np.sort(
        _fingerprints_as_uint64(sample_df.limit(2 * _MAX_SAMPLE).toArrow())
    )
    leaf_size = max(target_size / sample_modulus, _SAMPLE_PER_SHARD / 4)
    tree = ShardTree.fit(sampled_fingerprints, radius, leaf_size)

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, shard_ids in tree.route(_fingerprints_as_uint64(batch)):
                yield batch.take(row_idx).append_column("shard", pa.array(shard_ids))

    typed_df = points.selectExpr("fingerprint", "bigint(node) AS node")
    return typed_df.mapInArrow(
        route_to_shards, "fingerprint bigint, node bigint, shard bigint"
    )


def _fingerprints_as_uint64(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)
