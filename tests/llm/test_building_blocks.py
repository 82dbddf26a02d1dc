"""Tests for prefix sums and connected components."""

from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from leafline.llm.components import UnionFind, connected_components
from leafline.llm.prefix_sums import with_prefix_sum
from leafline.operators.small_tables import create_local_table
from tests.llm.rows import brute_force_components
from tests.support import collect_by_key


def expected_components(n_nodes: int, edges: list[tuple[int, int]]) -> dict[int, int]:
    adjacency = np.zeros((n_nodes, n_nodes), bool)
    for a, b in edges:
        adjacency[a, b] = adjacency[b, a] = True
    return brute_force_components(range(n_nodes), adjacency)


@pytest.mark.usefixtures("many_partitions")
def test_prefix_sums_handle_skewed_and_null_keys_across_partitions(spark):
    rows = [(i, ["hot", "hot", None, f"g{i % 5}"][i % 4], i % 7) for i in range(600)]
    df = create_local_table(spark, "id bigint, name string, n int", rows)
    result = collect_by_key(with_prefix_sum(df, ["name"], ["id"], "n", "before"), "id")
    for name in {row[1] for row in rows}:
        group_rows = [row for row in rows if row[1] == name]
        expected = list(accumulate((row[2] for row in group_rows[:-1]), initial=0))
        assert [result[row[0]]["before"] for row in group_rows] == expected


@given(st.lists(st.tuples(st.integers(0, 39), st.integers(0, 39)), max_size=60))
def test_union_find_root_is_smallest_reachable_node(edges):
    union_find = UnionFind(40)
    for batch in np.array_split(np.array(edges, int).reshape(-1, 2), 3):
        union_find.link(*batch.T)
    assert dict(enumerate(union_find.roots())) == expected_components(40, edges)


def test_connected_components_handle_shuffled_chain_skewed_star_and_self_loops(spark):
    chain = np.random.default_rng(1).permutation(24).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 40) for leaf in range(41, 700)),
        (40, 30),
        (25, 25),
    ]
    df = create_local_table(spark, "node bigint, other bigint", edges * 2)
    expected = {
        node: root
        for node, root in expected_components(700, edges).items()
        if node != root
    }
    assert dict(connected_components(df).collect()) == expected
