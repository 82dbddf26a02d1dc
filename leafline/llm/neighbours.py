"""Approximate nearest neighbour search by cosine similarity, with one HNSW graph per shard.

The index is a Parquet table that stores each shard as one row of flat arrays. Blocks of queries
are cogrouped with every shard, and Spark limits each query to its top k before the final shuffle.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    desc,
    row_number,
    size,
    sort_array,
)

from leafline.llm.hnsw import Graph
from leafline.llm.vectors import (
    VALID_EMBEDDING_PREDICATE,
    paired_cosine_similarity,
    unit,
)
from leafline.operators.batches import arrow_schema, to_matrix
from leafline.operators.repeats import deduplicate_by_key
from leafline.workspace import checkpoint

# Point i represents the rows ``ids[id_bounds[i]:id_bounds[i + 1]]``, which have identical vectors.
_SHARD_SCHEMA = (
    "dims int, shard int, n_points bigint, degree int, max_k int, "
    "ids array<bigint>, id_bounds array<int>, vectors array<double>, neighbours array<int>"
)
_CANDIDATE_SCHEMA = "query_id bigint, vec_id bigint, score double"
# Split small tables into a few shards anyway to retain some parallelism.
_FEW_SHARDS, _SMALL_SHARD_ROWS = 12, 512
_MIN_QUERY_BLOCK = 4096
_QUERY_BATCH_SIZE = 256

# (shard graph, shard vectors, query vectors, candidate count) -> point indices for each query.
SearchFn = Callable[[Graph, np.ndarray, np.ndarray, int], np.ndarray]


@dataclass(frozen=True)
class NeighbourIndex:
    """A nearest neighbour index over (vec_id, embedding) rows, stored at ``path``.

    Vectors that are null, empty, zero or contain null or non-finite values are skipped, and only
    vectors of the same dimension are compared. Rows with a null id are dropped, the rest are
    deduplicated by id, and other columns are ignored.
    """

    spark: SparkSession
    path: str

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        path: str,
        max_k: int = 100,
        degree: int = 24,
        width: int = 96,
        shard_values: int = 1 << 21,
    ) -> "NeighbourIndex":
        """Build and write the index, with up to about ``shard_values`` vector elements per shard.

        Identical vectors share one point. Ties go to the smaller id, so storing the ``max_k`` + 1
        smallest ids per point loses no results in searches for up to ``max_k`` neighbours.
        """
        output_schema = arrow_schema(_SHARD_SCHEMA)

        def build_shard(table: pa.Table) -> pa.Table:
            table = table.sort_by("draw")
            vectors = to_matrix(table["embedding"])
            ids = table["ids"].combine_chunks()
            graph = Graph.build(unit(vectors).astype(np.float32), degree, width)
            metadata = (
                vectors.shape[1],
                table["shard"][0].as_py(),
                len(vectors),
                degree,
                max_k,
            )
            arrays = (
                ids.values.to_numpy(),
                ids.offsets.to_numpy(),
                vectors.ravel(),
                graph.flat(),
            )
            return pa.table(
                [[value] for value in (*metadata, *arrays)], schema=output_schema
            )

        id_rank = row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
        capped_df = (
            _filter_valid_embeddings(embeddings)
            .withColumn("place", id_rank)
            .filter(col("place") <= max_k + 1)
        )
        ids = sort_array(collect_list("vec_id")).alias("ids")
        points_df = checkpoint(capped_df.groupBy("embedding").agg(ids))
        n_points, n_values = points_df.agg(count("*"), F.sum(size("embedding"))).first()
        min_shards = min(_FEW_SHARDS, 1 + n_points // _SMALL_SHARD_ROWS)
        n_shards = max(min_shards, math.ceil((n_values or 0) / shard_values))
        sharded_df = points_df.selectExpr(
            "*",
            "size(embedding) AS dims",
            "xxhash64(ids[0]) AS draw",
            f"int(pmod(xxhash64(ids[0]), {n_shards})) AS shard",
        )
        shard_groups = sharded_df.repartitionById(n_shards, "shard").groupBy(
            "shard", "dims"
        )
        shard_groups.applyInArrow(build_shard, _SHARD_SCHEMA).write.parquet(path)
        return cls(embeddings.sparkSession, path)

    def search(self, queries: DataFrame, k: int, width: int = 256) -> DataFrame:
        """Return each query's approximate top ``k`` neighbours as (query_id, rank, vec_id, score).

        The query's own id is excluded. ``score`` is the cosine similarity of the original vectors
        in double precision, and ties go to the smaller id. A larger ``width`` improves recall at
        a higher cost.
        """

        def search_graph(
            graph: Graph, _: np.ndarray, vectors: np.ndarray, n_candidates: int
        ) -> np.ndarray:
            return graph.search(unit(vectors).astype(np.float32), n_candidates, width)

        return self._nearest(queries, k, search_graph)

    def search_exactly(self, queries: DataFrame, k: int) -> DataFrame:
        """Run an exact, brute-force version of ``search``, comparing each query to every point."""

        def search_brute_force(
            _: Graph, points: np.ndarray, vectors: np.ndarray, n_candidates: int
        ) -> np.ndarray:
            return np.argsort(-(unit(vectors) @ unit(points).T), axis=1)[
                :, :n_candidates
            ]

        return self._nearest(queries, k, search_brute_force)

    def _nearest(self, queries: DataFrame, k: int, search_fn: SearchFn) -> DataFrame:
        shards_df = self.spark.read.schema(_SHARD_SCHEMA).parquet(self.path)
        queries = _filter_valid_embeddings(queries)
        max_shard_id, max_points, max_k = shards_df.agg(
            F.max("shard"), F.max("n_points"), F.min("max_k")
        ).first()
        if max_k is not None and k > max_k:
            raise ValueError(f"the index was built for at most {max_k} neighbours")
        # Shard-sized query blocks balance shard replication against query replication.
        n_blocks = 1 + queries.count() // max(max_points or 0, _MIN_QUERY_BLOCK)
        output_schema = arrow_schema(_CANDIDATE_SCHEMA)

        def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            results = (
                _find_shard_candidates(shard, block, k, search_fn)
                if shard.num_rows and block.num_rows
                else []
            )
            return pa.Table.from_batches(
                [pa.record_batch(columns, output_schema) for columns in results],
                output_schema,
            )

        shards_df = shards_df.selectExpr(
            "*", f"explode(sequence(0L, {n_blocks - 1})) AS block"
        )
        queries = queries.selectExpr(
            "*",
            "size(embedding) AS dims",
            f"pmod(xxhash64(vec_id), {n_blocks}) AS block",
            f"explode(sequence(0, {max_shard_id or 0})) AS shard",
        )
        group_keys = ("dims", "shard", "block")
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return (
            shards_df.groupBy(*group_keys)
            .cogroup(queries.groupBy(*group_keys))
            .applyInArrow(search_shard, _CANDIDATE_SCHEMA)
            .select(
                "query_id",
                row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .filter(col("rank") <= k)
        )


def recall(approximate: DataFrame, exact: DataFrame) -> float | None:
    """Return the fraction of ``exact`` neighbours in ``approximate``, or None if ``exact`` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined_df = exact.select(*join_keys).join(
        approximate.select(*join_keys, "rank"), join_keys, "left"
    )
    return joined_df.agg(avg(col("rank").isNotNull().cast("int"))).first()[0]


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    deduplicated_df = deduplicate_by_key(
        embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding"), "vec_id"
    )
    return deduplicated_df.filter(VALID_EMBEDDING_PREDICATE)


def _find_shard_candidates(
    shard: pa.Table, block: pa.Table, k: int, search_fn: SearchFn
) -> list[list[np.ndarray]]:
    """Return each query's top ``k`` candidates in one shard, reranked by exact cosine similarity."""
    ids, bounds, vectors, neighbours = (
        shard[name][0].values for name in ("ids", "id_bounds", "vectors", "neighbours")
    )
    ids_by_point = pc.list_slice(pa.ListArray.from_arrays(bounds, ids), 0, k + 1)
    points = vectors.to_numpy().reshape(len(ids_by_point), -1)
    degree = shard["degree"][0].as_py()
    graph = Graph.from_flat(
        unit(points).astype(np.float32), neighbours.to_numpy(), degree
    )
    results = []
    for batch in block.to_batches(_QUERY_BATCH_SIZE):
        queries = to_matrix(batch["embedding"])
        query_ids = batch["vec_id"].to_numpy()
        # Over-fetch so that exact scores can rank candidates that are tied in single precision.
        candidates = search_fn(graph, points, queries, 4 * (k + 1))
        query_idx = np.nonzero(candidates >= 0)[0]
        point_idx = candidates[candidates >= 0]
        candidate_ids = ids_by_point.take(point_idx)
        pair_idx = candidate_ids.value_parent_indices().to_numpy()
        vec_ids = candidate_ids.flatten().to_numpy()
        query_idx, scores = (
            query_idx[pair_idx],
            paired_cosine_similarity(queries[query_idx], points[point_idx])[pair_idx],
        )
        order = np.lexsort((vec_ids, -scores, query_idx))
        order = order[vec_ids[order] != query_ids[query_idx[order]]]
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < k
        ]
        results.append([query_ids[query_idx[top_k]], vec_ids[top_k], scores[top_k]])
    return results
