"""Test embedding deduplication and neighbour search against brute-force cosine similarity."""

import json

import numpy as np
import pytest

from leafline.llm import jobs
from leafline.llm.embedding_dedup import (
    Panel,
    find_near_duplicate_embeddings,
    find_similar_rows,
)
from leafline.llm.hnsw import Graph
from leafline.llm.neighbours import NeighbourIndex, recall
from leafline.llm.vectors import cosine_similarity, unit
from tests.llm.rows import (
    EDGE_CASE_VECTORS,
    cosine_matrix,
    embeddings,
    brute_force_components,
)
from tests.support import get_physical_plan, read_stored_rows


def make_clustered_vectors(n_vectors: int, dims: int) -> np.ndarray:
    """Generate random vectors, random walks with near-threshold steps, and near and exact duplicates."""
    rng = np.random.default_rng(5)
    vectors = list(
        unit(rng.normal(size=(n_vectors // 4, dims)) / np.arange(1, dims + 1) ** 0.5)
    )
    for _ in range(n_vectors // 4):
        step = unit(rng.normal(size=dims)) * rng.uniform(0.15, 0.25)
        vectors.append(unit(vectors[rng.integers(len(vectors))] + step))
    vectors += list(vectors[0] + 0.15 * unit(rng.normal(size=(n_vectors // 4, dims))))
    return np.array(vectors + [3 * vectors[1]] * (n_vectors // 4), np.float32)


def exact_neighbours(ids: list[int], vectors, query_ids, k: int) -> dict:
    similarities = cosine_matrix(vectors).round(12)
    neighbours = {}
    for query in query_ids:
        scores = similarities[ids.index(query)]
        top_k = sorted(
            (-score, other) for score, other in zip(scores, ids) if other != query
        )[:k]
        neighbours |= {
            (query, rank, other): -score for rank, (score, other) in enumerate(top_k, 1)
        }
    return neighbours


def assert_recall(result, expected: dict, min_recall: float) -> None:
    actual = {tuple(row)[:3]: row.score for row in result.collect()}
    assert len(actual) == len(expected)
    assert len(actual.keys() & expected.keys()) >= min_recall * len(expected)
    assert all(
        abs(actual[key] - expected[key]) < 1e-11
        for key in actual.keys() & expected.keys()
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("block_values", [16 * 120, 1 << 21])
def test_link_counts_and_components_match_brute_force(spark, block_values):
    vectors = make_clustered_vectors(2400, 16)
    ids = np.random.default_rng(0).permutation(2400).tolist()
    labels = (np.arange(2400) % 7 == 3).astype(int)
    adjacency = (cosine_matrix(vectors) >= 0.98) & (labels[:, None] == labels)
    roots = brute_force_components(ids, adjacency)
    df = embeddings(spark, zip(ids, vectors.tolist(), labels.tolist()))
    result = find_near_duplicate_embeddings(df, block_values=block_values)
    expected = [
        (i, n - 1, roots[i], roots[i] == i) for i, n in zip(ids, adjacency.sum(axis=1))
    ]
    assert sorted(map(tuple, result.collect())) == sorted(expected)


def test_invalid_vectors_and_null_labels_have_no_near_duplicates(spark):
    ones = [1.0] * 8
    rows = [
        (0, ones, 1),
        (1, [2.0] * 8, 1),
        (1, [2.0] * 8, 1),
        (2, ones, 2),
        (None, ones, 1),
    ]
    rows += [(3, ones, None), (4, ones, None), (5, [1.0, 1.0], 1), (6, [1e30, 1e30], 1)]
    rows += [(i, vector, 1) for i, vector in enumerate(EDGE_CASE_VECTORS * 2, start=7)]
    result = sorted(
        map(tuple, find_near_duplicate_embeddings(embeddings(spark, rows)).collect())
    )
    expected_duplicates = {
        0: (1, 0, True),
        1: (1, 0, False),
        5: (1, 5, True),
        6: (1, 5, False),
    }
    assert result == [(i, *expected_duplicates.get(i, (0, i, True))) for i in range(19)]
    assert find_near_duplicate_embeddings(embeddings(spark, [])).count() == 0


def test_dissimilar_panels_are_pruned_before_all_dimensions_are_compared():
    vectors = np.random.default_rng(0).normal(size=(200, 64))
    left, right = (
        Panel.of(np.arange(100), half, np.eye(64)) for half in np.split(vectors, 2)
    )
    assert find_similar_rows(left._replace(stages=left.stages[:1]), right, 0.98) is None


def test_cosine_similarity_is_stable_at_extreme_magnitudes():
    assert cosine_similarity(
        np.array([[3e300, 4e300]]), np.array([[3e-300, 0.0]])
    ) == pytest.approx(0.6)


def test_narrow_beam_search_has_high_recall_on_large_graph():
    points = unit(np.random.default_rng(0).normal(size=(5100, 24))).astype(np.float32)
    graph = Graph.build(points[100:], degree=12, width=48)
    assert [len(layer) for layer in graph.layers] == [5000, 416, 34, 2]
    approx = Graph.from_flat(points[100:], graph.flat(), 12).search(points[:100], 5, 48)
    exact = np.argsort(-points[:100] @ points[100:].T, axis=1)[:, :5]
    assert (
        np.mean([np.isin(expected, actual) for expected, actual in zip(exact, approx)])
        >= 0.9
    )


def test_neighbour_search_handles_clusters_and_many_duplicates(spark, tmp_path):
    vectors = make_clustered_vectors(3000, 16)
    ids = np.random.default_rng(0).permutation(3000).tolist()
    df = embeddings(spark, zip(ids, vectors.tolist(), [None] * 3000))
    index = NeighbourIndex.build(df, str(tmp_path / "index"))
    queries = df.filter("vec_id % 20 = 0")
    expected = exact_neighbours(ids, vectors, range(0, 3000, 20), 5)
    approx = index.search(queries, 5)
    exact = index.search_exactly(queries, 5)
    assert_recall(exact, expected, 0.99)
    assert_recall(approx, expected, 0.95)
    assert recall(approx, exact) >= 0.95
    assert not any(
        join in get_physical_plan(approx) for join in ("Cartesian", "NestedLoop")
    )
    with pytest.raises(ValueError, match="at most 100"):
        index.search(queries, 101)


def test_neighbour_search_handles_fewer_than_k_candidates_ties_and_invalid_vectors(
    spark, tmp_path
):
    ids = [0, 7, 3, 5]
    vectors = [[1.0, 0.0], [0.0, 1.0], [0.0, -2.0], [1.0, 0.0]]
    rows = [
        (i, vector, 1)
        for i, vector in [*zip(ids, vectors), *enumerate(EDGE_CASE_VECTORS, 10)]
    ]
    df = embeddings(spark, [*rows, rows[0], (None, [1.0, 1.0], 1), (20, [1.0] * 3, 1)])
    result = NeighbourIndex.build(df, str(tmp_path / "few")).search(df, 5)
    assert_recall(result, exact_neighbours(ids, vectors, ids, 5), 1)
    empty_index = NeighbourIndex.build(df.limit(0), str(tmp_path / "none"))
    assert empty_index.search(df, 5).count() == 0


def test_embedding_jobs_on_sample_tables(spark, large_farm, tmp_path):
    rows = read_stored_rows(large_farm, "embeddings")
    ids = [row["vec_id"] for row in rows]
    vectors = [row["embedding"] for row in rows]
    result = jobs.find_neighbours(spark, large_farm, str(tmp_path), measure_recall=True)
    assert_recall(
        result, exact_neighbours(ids, vectors, [i for i in ids if i % 50 == 0], 5), 0.9
    )
    assert json.loads((tmp_path / "recall.json").read_text())["recall"] >= 0.9

    labels = np.array([row["label"] for row in rows])
    n_links = ((cosine_matrix(vectors) >= 0.98) & (labels[:, None] == labels)).sum(
        axis=1
    ) - 1
    grouped = jobs.group_similar_embeddings(spark, large_farm)
    assert dict(grouped.select("vec_id", "n_links").collect()) == dict(
        zip(ids, n_links)
    )
