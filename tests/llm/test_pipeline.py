"""End-to-end tests of the corpus pipeline that check the output of each stage."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from leafline.llm.packing import assemble_sequences
from leafline.llm.tokens import ID_TYPE
from leafline.operators.small_tables import create_local_table
from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    make_corrupted_prose,
    make_prose,
    with_conflicting_columns,
)
from tests.support import collect_rows


def run_pipeline_on_rows(spark, data_dir, rows, positive_ids) -> list[list[dict]]:
    """Run the pipeline on the given rows and return the rows written by each stage."""
    documents_df = with_conflicting_columns(
        create_local_table(spark, "doc_id bigint, text string, source string", rows)
    )
    documents_df = documents_df.selectExpr("*", "bigint(length(text)) AS n_chars")
    documents_df.write.parquet(f"{data_dir}/documents.parquet")
    labels = [(doc_id, 1) for doc_id in positive_ids] + [(None, 1), (0, None)]
    labels_df = create_local_table(spark, "doc_id bigint, quality int", labels)
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    stage_dfs = [
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(stage_df.dtypes == documents_df.dtypes for stage_df in stage_dfs[:-1])
    return [collect_rows(stage_df) for stage_df in stage_dfs]


def test_pipeline_filters_deduplicates_mixes_and_packs(spark, tmp_path, library_ids):
    texts = [make_prose(i, 60 + 5 * i) for i in range(200)]
    texts += (
        [make_corrupted_prose(i, 100) for i in range(40)]
        + [text + "\n" for text in texts[:30]]
        + EDGE_CASE_TEXTS
    )
    rows = [
        (i, text, ["a", "a", "b", "c", None][i % 5]) for i, text in enumerate(texts)
    ]
    filtered, deduplicated, mixed, packed = run_pipeline_on_rows(
        spark, tmp_path, [*rows, rows[50], (None, texts[0], "a")], range(0, 200, 2)
    )

    def get_non_edge_case_ids(stage_rows: list[dict]) -> list[int]:
        return sorted(
            row["doc_id"] for row in stage_rows if row["doc_id"] in range(270)
        )

    assert set(get_non_edge_case_ids(filtered)) == {*range(200), *range(240, 270)}
    assert get_non_edge_case_ids(deduplicated) == list(range(200))
    word_counts, token_counts = Counter(), Counter()
    for row in mixed:
        assert row["n_chars"] == len(row["text"])
        word_counts[row["source"]] += len(row["text"].encode().split())
        token_counts[row["doc_id"]] += len(library_ids(row["text"])) + 1
    total_words = sum(len((row["text"] or "").encode().split()) for row in deduplicated)
    targets = {
        "a": total_words / 7,
        "b": 2 * total_words / 7,
        "c": 3 * total_words / 7,
        None: total_words / 7,
    }
    assert word_counts == pytest.approx(targets, abs=0.5)
    for row in packed:
        token_counts[row["doc_id"]] -= row["length"]
    assert not any(token_counts.values())

    expected, actual = Counter(), Counter()
    for row in mixed:
        ids = (*library_ids(row["text"]), 0)
        expected.update(
            (row["doc_id"], ids[start : start + 2048])
            for start in range(0, len(ids), 2048)
        )
    for row in assemble_sequences(
        spark.read.parquet(f"{tmp_path}/out/best_fit_packing")
    ).collect():
        chunks = np.split(np.frombuffer(row.ids, ID_TYPE), row.offsets[1:])
        actual.update(
            zip(row.doc_ids, (tuple(chunk.tolist()) for chunk in chunks), strict=True)
        )
    assert actual == expected


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", "a")]])
def test_corpus_without_words_produces_no_sequences(spark, tmp_path, rows):
    assert list(map(len, run_pipeline_on_rows(spark, tmp_path, rows, []))) == [
        len(rows),
        len(rows) // 2,
        0,
        0,
    ]
