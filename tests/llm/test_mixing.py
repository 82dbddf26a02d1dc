"""Mixing sources to target weights."""

from collections import Counter

import pytest

from leafline.llm import jobs, mixing
from leafline.operators.small_tables import create_local_table
from tests.llm.rows import EDGE_CASE_TEXTS, make_prose, with_conflicting_columns
from tests.support import collect_by_key, collect_rows, read_stored_rows


def make_corpus(spark, rows):
    return with_conflicting_columns(
        create_local_table(spark, "doc_id bigint, text string, source string", rows)
    )


def n_words(text: str | None) -> int:
    return len((text or "").encode().split())


def expected_targets(source_sizes: Counter) -> dict:
    names = sorted(source_sizes, key=lambda name: (name is None, name or ""))
    weights = {name: 1 + i % 3 for i, name in enumerate(names)}
    targets = {}
    while True:
        words_per_weight = (source_sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            name
            for name in weights
            if weights[name] * words_per_weight > 3 * source_sizes[name]
        ]
        if not capped_sources:
            return targets | {
                name: weight * words_per_weight for name, weight in weights.items()
            }
        for name in capped_sources:
            targets[name] = 3 * source_sizes[name]
            del weights[name]


def assert_meets_budgets(plan: dict, rows: list[tuple]) -> None:
    source_sizes = Counter()
    sampled_words = Counter()
    truncated_docs = Counter()
    for doc_id, text, source in rows:
        source_sizes[source] += n_words(text)
        sampled_words[source] += plan[doc_id]["taken"]
        truncated_docs[source] += plan[doc_id]["taken"] % max(n_words(text), 1) > 0
    targets = expected_targets(source_sizes)
    assert len(plan) == len(rows) and max(truncated_docs.values()) <= 1
    for doc_id, text, source in rows:
        row = plan[doc_id]
        epochs = targets[source] / max(source_sizes[source], 1)
        assert (row["size"], row["source_size"]) == (
            n_words(text),
            source_sizes[source],
        )
        assert row["target"] == pytest.approx(targets[source])
        assert abs(sampled_words[source] - targets[source]) <= 0.5
        assert (
            int(epochs) * row["size"]
            <= row["taken"]
            <= min(3, int(epochs) + 1) * row["size"]
        )


@pytest.mark.usefixtures("many_partitions")
def test_meets_exact_budgets_with_skew_capped_sources_and_edge_cases(spark):
    sources = (
        ["hot"] * 400
        + ["Z"] * 60
        + ["é"] * 45
        + ["😀"] * 2
        + ["\uffff"] * 90
        + [None] * 9
    )
    rows = [(i, make_prose(i, 5 + i % 30), source) for i, source in enumerate(sources)]
    rows += [(1000 + i, text, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (2000, None, "")
    ]
    documents_df = make_corpus(spark, [*rows, rows[0], (None, "no id", "hot")])
    plan_df = jobs.plan_weighted_mix(documents_df)
    plan_by_id = collect_by_key(plan_df, "doc_id")
    assert_meets_budgets(plan_by_id, rows)
    assert (
        collect_by_key(jobs.plan_weighted_mix(documents_df.repartition(5)), "doc_id")
        == plan_by_id
    )

    mixed_df = mixing.apply_mix(documents_df, plan_df)
    assert mixed_df.columns == documents_df.columns
    word_counts = Counter()
    texts = {doc_id: text for doc_id, text, _ in rows}
    for row in collect_rows(mixed_df):
        assert texts[row["doc_id"]].startswith(row["text"]) and row["size"] == "extra"
        word_counts[row["doc_id"]] += n_words(row["text"])
    assert word_counts == {
        doc_id: row["taken"] for doc_id, row in plan_by_id.items() if row["taken"]
    }


def test_custom_weights_truncate_long_text_after_last_sampled_word(spark):
    documents_df = make_corpus(
        spark, [(1, "word \n" * 200_000, "a"), (2, "left out", "b")]
    )
    weights_df = create_local_table(
        spark, "source string, weight double", [("a", 1.0), ("c", 5.0)]
    )
    plan_df = mixing.plan_mix(mixing.count_words(documents_df), weights_df, share=0.5)
    (row,) = collect_rows(mixing.apply_mix(documents_df, plan_df))
    assert row["text"] == "word \n" * 100_000 + "word"


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_gets_zero_budget(spark, rows):
    plan_df = jobs.plan_weighted_mix(make_corpus(spark, rows))
    assert [tuple(row) for row in plan_df.collect()] == [(1, 0, 0, 0.0, 0, None)] * len(
        rows
    )


def test_job_meets_budgets_on_sample_tables(spark, small_farm):
    rows = [
        (r["doc_id"], r["text"], r["source"])
        for r in read_stored_rows(small_farm, "documents")
    ]
    assert_meets_budgets(
        collect_by_key(jobs.mix_sources(spark, small_farm), "doc_id"), rows
    )
