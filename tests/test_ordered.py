"""Tests for sliced windows, random splits and other generic operators."""

import random
import time
from collections import Counter

import numpy as np
import pytest

from leafline.operators import ordered, splits
from leafline.operators.batches import tree_aggregate
from leafline.operators.dictionaries import build_dictionaries, decode, encode
from leafline.operators.small_tables import create_local_table, materialise_lookup
from leafline.plans.catalogue import JOBS
from leafline.session import overridden
from tests.support import (
    assert_rows_equal,
    collect_by_key,
    get_physical_plan,
    collect_rows,
)

SCANS = {
    "before": ordered.previous_non_null("value"),
    "after": ordered.next_non_null("value"),
    "record": ordered.preceding_max("value"),
    "so_far": ordered.running_sum("value"),
    "total": ordered.group_aggregate("sum", "value"),
}


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(1)
    keys = ("hot", "hot", "hot", None, None, "warm")
    values = (None, None, None, -4, 1, 9)
    rows = [
        (rng.choice(keys), rng.choice((None, 1, 2)), i, rng.choice(values))
        for i in range(300)
    ]
    return create_local_table(
        spark, "key string, time int, id int, value int", [*rows, ("cold", 1, -1, 5)]
    )


@pytest.mark.parametrize("slice_rows", [1, 20])
def test_sliced_scans_match_unsliced_windows(spark, skewed, slice_rows):
    unsliced = ordered.OrderedGroups(skewed, ["key"], ["time", "id"])
    with overridden(spark, {ordered.SLICE_ROWS_SETTING: str(slice_rows)}):
        sliced = ordered.OrderedGroups(skewed, ["key"], ["time", "id"])
    assert sliced.is_split and not unsliced.is_split
    assert collect_by_key(sliced.scan(skewed, **SCANS), "id") == collect_by_key(
        unsliced.scan(skewed, **SCANS), "id"
    )


@pytest.mark.parametrize(
    "n_copies", [1, 200], ids=["a few copies", "a flood of copies"]
)
def test_scan_deduplicates_rows(spark, skewed, n_copies):
    duplicates_df = skewed.filter("value = 9 AND id < 40").selectExpr(
        "*", f"explode(sequence(1, {n_copies}))"
    )
    df = skewed.union(duplicates_df.select(*skewed.columns))
    expected_df = ordered.OrderedGroups(skewed, ["key"], ["time", "id"]).scan(
        skewed, **SCANS
    )
    with overridden(spark, {ordered.SLICE_ROWS_SETTING: "20"}):
        sliced = ordered.OrderedGroups(df, ["key"], ["time", "id"])
    assert collect_by_key(
        sliced.scan(df, drop_copies=True, **SCANS), "id"
    ) == collect_by_key(expected_df, "id")


def test_hot_key_is_split_across_partitions_when_all_timestamps_tie(spark):
    df = spark.range(20_000).selectExpr("id DIV 20000 AS key", "0 AS time", "id")
    settings = {
        ordered.SLICE_ROWS_SETTING: "200",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, settings):
        groups = ordered.OrderedGroups(df, ["key"], ["time", "id"])
        numbered_df = groups.scan(df.repartition("key"), place=ordered.running_sum("1"))
        rows = collect_rows(
            numbered_df.selectExpr("id", "place", "spark_partition_id() AS task")
        )
    assert all(row["place"] == row["id"] + 1 for row in rows)
    assert max(Counter(row["task"] for row in rows).values()) < len(rows) / 4


def test_query_planning_scales_to_thousands_of_slice_boundaries(spark):
    df = spark.range(30_000).selectExpr("id DIV 30000 AS key", "id")
    with overridden(spark, {ordered.SLICE_ROWS_SETTING: "1"}):
        groups = ordered.OrderedGroups(df, ["key"], ["id"])
    numbered_df = groups.scan(df, place=ordered.running_sum("1"))
    start = time.monotonic()
    get_physical_plan(numbered_df)
    assert time.monotonic() - start < 30
    assert all(row["place"] == row["id"] + 1 for row in collect_rows(numbered_df))


def test_train_test_split_is_exact_random_and_independent_of_row_order(spark):
    class_sizes = {"a": 1, "b": 2, "c": 3, "d": 7, "e": 8, "f": 500}
    labels = [label for label, size in class_sizes.items() for _ in range(size)]
    forward_split, reversed_split = (
        collect_by_key(
            splits.split_train_test(
                create_local_table(spark, "id int, label string", rows), "label", "id"
            ),
            "id",
        )
        for rows in (list(enumerate(labels)), list(enumerate(labels))[::-1])
    )
    test_rows = [row for row in forward_split.values() if row["split"] == "test"]
    assert forward_split == reversed_split
    assert Counter(row["label"] for row in test_rows) == {
        "c": 1,
        "d": 1,
        "e": 2,
        "f": 100,
    }
    assert 200 < np.mean([row["id"] for row in test_rows]) < 320


def test_balanced_classes_split_80_10_with_remainder_in_test(spark):
    df = spark.range(1737).selectExpr("id", "id < 737 AS label")
    rows = collect_rows(splits.split_train_val_test(df, "label", "id", per_label=737))
    counts = Counter((row["label"], row["split"]) for row in rows)
    for label in (True, False):
        assert [counts[label, split] for split in ("train", "val", "test")] == [
            589,
            73,
            75,
        ]
    assert counts[False, "unused"] == 263


def test_tree_aggregate_merges_many_partitions_in_levels(spark):
    def summarise(batches):
        for batch in batches:
            for number in batch["id"].to_pylist():
                yield 1, {number % 2: np.array([number, 1])}

    count, by_parity = tree_aggregate(spark.range(0, 100, 1, 5), 5000, summarise)
    assert (count, by_parity[0].tolist(), by_parity[1].tolist()) == (
        100,
        [2450, 50],
        [2500, 50],
    )
    assert tree_aggregate(spark.range(0), 1, summarise) is None


def test_lookup_table_is_broadcast_only_within_row_limit(spark):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for max_rows, is_broadcast in ((10, True), (9, False)):
            joined_df = spark.range(50).join(
                materialise_lookup(spark.range(10), max_rows), "id"
            )
            assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
            assert joined_df.count() == 10


def test_dictionary_encoding_round_trips(spark):
    df = create_local_table(
        spark, "soil string", [("loam",), ("Loam",), ("loam",), ("é",)]
    )
    dictionaries = materialise_lookup(build_dictionaries(df, ["soil"]))
    codes_df = encode(df, dictionaries, "soil", "soil", "code").select("code")
    assert_rows_equal(
        collect_rows(
            decode(codes_df, dictionaries, "soil", "code", "soil").drop("code")
        ),
        collect_rows(df),
    )


def test_dictionary_encoding_scales_beyond_broadcast_and_single_task_limits(spark):
    df = spark.range(110_000).selectExpr("id", "format_string('%06d', id) AS soil")
    dictionaries = materialise_lookup(build_dictionaries(df, ["soil"]))
    assert (
        encode(df, dictionaries, "soil", "soil", "code").filter("code = id").count()
        == 110_000
    )


@pytest.mark.parametrize(
    ("job", "pushed", "unread"),
    [
        ("packet_loss_rate", "IsNotNull(seq)", "temperature"),
        ("head_comparison", "EqualTo(split,test)", "intensity"),
        ("early_stopping", "LessThanOrEqual(epoch,50)", "loss:"),
        ("training_batches", "StringStartsWith(path,dataset/)", "content"),
        ("contrastive_loss", "IsNotNull(batch_id)", "embedding:"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, odd_farm, job, pushed, unread
):
    plan = get_physical_plan(JOBS[job](spark, odd_farm))
    assert pushed in plan and unread not in plan


@pytest.mark.parametrize("job", ["run_leaderboard", "cluster_review_sheet"])
def test_top_n_limit_is_applied_before_shuffle(spark, odd_farm, job):
    assert ", Partial" in get_physical_plan(JOBS[job](spark, odd_farm))
