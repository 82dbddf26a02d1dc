"""Best-fit decreasing packing, compared with a sequential reference implementation."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from leafline.llm import jobs, packing
from leafline.llm.best_fit import best_fit_decreasing
from leafline.llm.tokens import DocumentEncoder
from leafline.operators.small_tables import create_local_table
from tests.llm.rows import EDGE_CASE_TEXTS, documents, make_prose
from tests.support import collect_by_key, collect_rows, read_stored_rows


def sequential_bin_fills(lengths, capacity: int) -> list[int]:
    """Pack items one at a time with best-fit decreasing and return the sorted bin fill levels."""
    fills: list[int] = []
    for length in sorted(lengths, reverse=True):
        best_fill = max(
            (fill for fill in fills if fill + length <= capacity), default=0
        )
        if best_fill:
            fills.remove(best_fill)
        fills.append(best_fill + length)
    return sorted(fills)


def get_contiguous_bin_fills(placements) -> list[int]:
    fills = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert fills[sequence_id] == offset
        fills[sequence_id] += length
    return sorted(fills.values())


def expected_chunks(rows, library_ids, capacity: int) -> list[tuple]:
    chunks = []
    for doc_id, text in rows:
        token_ids = np.array([*library_ids(text), 0], "<u4")
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk_tokens = token_ids[start : start + capacity]
            chunks.append(
                (doc_id, chunk_index, start, len(chunk_tokens), chunk_tokens.tobytes())
            )
    return chunks


@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_batched_packing_matches_sequential_bin_fills(case):
    capacity, lengths = case[0], case[1] * 3
    placements = [
        (
            run.first_bin + n // run.per_bin,
            run.offset + n % run.per_bin * run.length,
            run.length,
        )
        for run in best_fit_decreasing(Counter(lengths), capacity)
        for n in range(run.stop_piece - run.first_piece)
    ]
    assert get_contiguous_bin_fills(placements) == sequential_bin_fills(
        lengths, capacity
    )


def test_plan_size_is_bounded_for_large_corpus():
    counts = dict(
        enumerate(np.random.default_rng(0).integers(1, 10**9, 2048).tolist(), start=1)
    )
    assert len(list(best_fit_decreasing(counts, 2048))) < 20 * 2048


@pytest.mark.usefixtures("many_partitions")
def test_edge_case_and_duplicate_documents_round_trip_through_packing(
    spark, tokenizer_path, library_ids
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        make_prose(0, 9000),
        *(make_prose(i, i) for i in range(70)),
    ]
    rows = [*enumerate(texts), *[(3, "one")] * 300, (None, "no id")]
    encoder = DocumentEncoder(spark, tokenizer_path, 0)
    packed_df = packing.pack_pieces(
        packing.encode_pieces(documents(spark, rows), encoder, 64), 64
    )
    packed_rows = collect_rows(packed_df)
    expected = expected_chunks(rows, library_ids, 64)
    assert Counter(tuple(row.values())[:5] for row in packed_rows) == Counter(expected)
    placements = [
        (row["sequence_id"], row["offset"], row["length"]) for row in packed_rows
    ]
    assert get_contiguous_bin_fills(placements) == sequential_bin_fills(
        [chunk[3] for chunk in expected], 64
    )
    sequences = collect_by_key(packing.assemble_sequences(packed_df), "sequence_id")
    for row in packed_rows:
        assert sequences[row["sequence_id"]]["ids"][4 * row["offset"] :].startswith(
            row["ids"]
        )


def test_handles_invalid_lengths_conflicting_columns_and_empty_input(spark):
    schema = "doc_id bigint, piece int, length int, offset string, row string"
    rows = [(i, 0, length, "x", "y") for i, length in enumerate([None, 0, 9, 8])]
    chunks_df = create_local_table(spark, schema, rows)
    packed_by_id = collect_by_key(packing.pack_pieces(chunks_df, 8), "doc_id")
    assert [packed_by_id[i]["offset"] for i in range(4)] == [None, None, None, 0]
    assert packed_by_id[3]["row"] == "y"
    assert packing.pack_pieces(chunks_df.limit(0), 8).count() == 0


def test_job_matches_reference_packing_on_sample_tables(spark, small_farm, library_ids):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(small_farm, "documents")
    ]
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in expected_chunks(rows, library_ids, 2048)
    ]
    packed_rows = jobs.pack_documents(spark, small_farm).collect()
    assert sorted(tuple(row)[:5] for row in packed_rows) == sorted(expected)
    placements = [(row.sequence_id, row.offset, row.length) for row in packed_rows]
    assert get_contiguous_bin_fills(placements) == sequential_bin_fills(
        [chunk[3] for chunk in expected], 2048
    )


def test_duplicate_documents_are_distributed_across_sequences(spark):
    def collect_assignments(n_partitions: int) -> list[tuple]:
        range_df = spark.range(0, 1200, 1, n_partitions)
        chunks_df = range_df.selectExpr(
            "id DIV 3 AS doc_id", "0 AS piece", "10L AS length"
        )
        return sorted(
            packing.pack_pieces(chunks_df, 40).select("doc_id", "sequence_id").collect()
        )

    assignments = collect_assignments(1)
    assert len({sequence_id for _, sequence_id in assignments}) == 300
    assert len(set(assignments)) >= 1190
    assert collect_assignments(7) == assignments
