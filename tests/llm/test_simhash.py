"""SimHash fingerprinting and near-duplicate clustering, compared with brute-force results."""

import re

import numpy as np
import pytest
import xxhash

from leafline.llm import jobs
from leafline.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    group_near_duplicates,
)
from leafline.llm.vantage import ShardTree, find_pairs_within_radius
from leafline.operators.small_tables import create_local_table
from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    brute_force_components,
)
from tests.support import collect_by_key, read_stored_rows


def literal_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def make_clustered_fingerprints(n_points: int) -> np.ndarray:
    """Generate equal parts random fingerprints, bit-flipped neighbours and one dense cluster."""
    rng = np.random.default_rng(3)
    points = rng.integers(0, 2**64, n_points // 3, np.uint64).tolist()
    for _ in range(n_points // 3):
        flip_mask = sum(
            1 << int(bit) for bit in rng.choice(64, rng.integers(4), replace=False)
        )
        points.append(points[rng.integers(len(points))] ^ flip_mask)
    points += [points[0] ^ int(bits) for bits in rng.integers(0, 2**12, n_points // 3)]
    return np.array(points, np.uint64)


def within_hamming_radius(points: np.ndarray, radius: int) -> np.ndarray:
    return np.bitwise_count(points[:, None] ^ points) <= radius


@pytest.mark.parametrize("radius", [0, 2, 3])
def test_radius_search_matches_brute_force(radius):
    points = make_clustered_fingerprints(3000)
    actual = np.zeros((3000, 3000), bool)
    for left, right in find_pairs_within_radius(points, radius):
        actual[left, right] = True
    assert np.array_equal(actual, np.triu(within_hamming_radius(points, radius), 1))


def test_shards_are_small_and_colocate_all_pairs_within_radius():
    points = make_clustered_fingerprints(3000)
    tree = ShardTree.fit(points[::5], 2, 60)
    membership = np.zeros((3000, len(tree.inner)), np.float32)
    for rows, shards in tree.route(points):
        membership[rows, shards] = 1
    assert (membership @ membership.T)[within_hamming_radius(points, 2)].all()
    assert np.median(membership.sum(axis=0)[tree.inner < 0]) < 400


@pytest.mark.usefixtures("many_partitions")
def test_finds_connected_components_across_overlapping_shards_and_tiles(spark):
    points = np.concatenate(
        [make_clustered_fingerprints(1500), np.full(600, 77, np.uint64)]
    )
    ids = (np.random.default_rng(0).permutation(len(points)) - 100).tolist()
    rows = zip(ids, points.view(np.int64).tolist())
    fingerprints_df = create_local_table(
        spark, "doc_id bigint, fingerprint bigint", rows
    )
    components_df = link_fingerprints(fingerprints_df, max_distance=2, shard_points=150)
    components = dict(components_df.select("doc_id", "component_id").collect())
    assert components == brute_force_components(ids, within_hamming_radius(points, 2))


def test_deduplication_handles_edge_cases_long_near_duplicates_and_duplicate_rows(
    spark,
):
    long_text = make_prose(1, 70_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        long_text,
        long_text.replace(" ", " extra ", 1),
        "a b c a b c d",
    ]
    corpus_df = documents(spark, [*enumerate(texts), (9, long_text), (None, "no id")])
    groups = collect_by_key(group_near_duplicates(corpus_df), "doc_id")
    sorted_rows = [groups[i] for i in sorted(groups)]
    assert [row["fingerprint"] % 2**64 for row in sorted_rows] == list(
        map(literal_simhash, texts)
    )
    assert [row["component_id"] for row in sorted_rows] == [
        0,
        0,
        0,
        3,
        4,
        5,
        6,
        7,
        4,
        9,
        9,
        11,
    ]
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert sorted(collect_by_key(deduplicated_df, "doc_id")) == [
        0,
        3,
        4,
        5,
        6,
        7,
        9,
        11,
    ]


def test_job_matches_brute_force_on_sample_tables(spark, small_farm):
    rows = read_stored_rows(small_farm, "documents")
    ids = [row["doc_id"] for row in rows]
    fingerprints = [literal_simhash(row["text"]) for row in rows]
    components = brute_force_components(
        ids, within_hamming_radius(np.array(fingerprints, np.uint64), 2)
    )
    expected = [
        (i, f"{value:016x}", components[i]) for i, value in zip(ids, fingerprints)
    ]
    groups_df = jobs.group_similar_texts(spark, small_farm)
    assert sorted(map(tuple, groups_df.collect())) == sorted(expected)
