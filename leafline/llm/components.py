"""Connected components using union-find within a task and star contraction across tasks.

The contraction alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014).
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from leafline.operators.skew import salted_join
from leafline.sources.tables import write_table
from leafline.workspace import new_folder


class UnionFind:
    """Vectorised union-find over the nodes ``0..size-1``."""

    def __init__(self, size: int) -> None:
        self._parent = np.arange(size)

    def roots(self, nodes: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the root of each node, which is the smallest node in its component."""
        while True:
            parents = self._parent[nodes]
            grandparents = self._parent[parents]
            if np.array_equal(parents, grandparents):
                return grandparents
            self._parent[nodes] = grandparents

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the components of ``left[i]`` and ``right[i]`` for every i."""
        while len(left):
            left, right = self.roots(left), self.roots(right)
            disjoint = left != right
            left, right = left[disjoint], right[disjoint]
            np.minimum.at(
                self._parent, np.maximum(left, right), np.minimum(left, right)
            )


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for the graph with edges (node, other).

    A component is identified by its smallest node, which is omitted from the result. Every step is
    materialised to shared storage, so losing an executor recomputes at most one step.
    """
    ordered = links.selectExpr(
        "greatest(node, other) AS high", "least(node, other) AS low"
    )
    edges = _materialise_edges(ordered.filter("high != low"))
    while not _is_star_forest(edges):
        edges = _materialise_edges(_small_star(_large_star(edges)))
    return edges.selectExpr("high AS node", "low AS component")


def _materialise_edges(edges: DataFrame) -> DataFrame:
    return write_table(edges.distinct(), new_folder(edges.sparkSession, "links"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        expr("any(is_high) AND count(*) > 1").alias("unsettled")
    )
    return nodes.filter("unsettled").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    joined = salted_join(
        edges, min_neighbours.withColumnRenamed("high", "low"), ["low"], "high"
    )
    return _materialise_edges(joined.selectExpr("high", "coalesce(lowest, low) AS low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    joined = salted_join(edges, min_neighbours, ["high"], "low", "inner")
    return joined.selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")
