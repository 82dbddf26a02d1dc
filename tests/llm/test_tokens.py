"""Text tokenization, the wavelet matrix and the token store."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from leafline.llm import jobs
from leafline.llm.token_store import TokenStore
from leafline.llm.tokens import DocumentEncoder, TextEncoder
from leafline.llm.wavelet import WaveletMatrix
from tests.llm.rows import EDGE_CASE_TEXTS, documents, make_prose
from tests.support import collect_rows, read_stored_rows

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [" ", "\n", "\u00a0", "\u0301", "Σ", "'s", "a", "7", ".", "<|endoftext|>"]
)


@pytest.fixture(scope="module")
def forgetful_encoder(tokenizer_path):
    return TextEncoder(Path(tokenizer_path).read_text(), memo_bytes=300)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=3)).map("".join), max_size=4
    )
)
def test_per_word_encoding_matches_full_text_encoding(
    forgetful_encoder, library_ids, texts
):
    assert forgetful_encoder.by_word
    encoded = forgetful_encoder.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [library_ids(text) for text in texts]


def test_whitespace_preserving_tokenizer_uses_full_text_encoding(tokenizer_path):
    tokenizer_json = Path(tokenizer_path).with_name("byte_bpe_50k.json").read_text()
    encoder = TextEncoder(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    assert not encoder.by_word
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids
        for text in EDGE_CASE_TEXTS[1:]
    ]
    assert encoder.encode(pa.array(EDGE_CASE_TEXTS[1:])).to_pylist() == expected


@pytest.mark.parametrize(
    ("length", "n_ids"),
    [(1, 1), (512, 2), (513, 256), (4000, 257), (65_536, 9), (300_001, 90_000)],
)
def test_wavelet_matrix_access_rank_select_and_decode(length, n_ids):
    rng = np.random.default_rng(length)
    tokens = (3 + rng.integers(0, n_ids, length)).astype(np.uint32)
    matrix = WaveletMatrix.build(tokens)
    positions = np.append(rng.integers(0, length, 300), [0, length - 1])
    assert np.array_equal(matrix.decode(), tokens)
    assert np.array_equal(matrix.access(positions), tokens[positions])
    assert matrix.count(2) == 0
    for token in tokens[positions[-6:]]:
        occurrences = np.flatnonzero(tokens == token)
        assert matrix.count(token) == len(occurrences)
        assert np.array_equal(
            matrix.rank(token, positions), np.searchsorted(occurrences, positions)
        )
        assert np.array_equal(
            matrix.select(token, np.arange(len(occurrences))), occurrences
        )


@pytest.mark.usefixtures("many_partitions")
def test_sharded_store_queries_match_flat_array(
    spark, tmp_path, tokenizer_path, library_ids
):
    texts = [
        *EDGE_CASE_TEXTS,
        make_prose(0, 50_000),
        *(make_prose(i, 20 + i) for i in range(60)),
    ]
    rows = [((i * 37) % 101 - 50, text) for i, text in enumerate(texts)]
    rows.append(rows[10])
    corpus_df = documents(spark, [*rows, (None, "no id")])
    store = TokenStore.write(
        corpus_df, str(tmp_path), DocumentEncoder(spark, tokenizer_path, 1), 300
    )
    (tmp_path / "shards" / "left-by-a-lost-task").write_bytes(b"not a shard")
    assert store.manifest().count() > 12

    all_tokens, doc_offsets, expected = [], [], []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        ids = [*library_ids(text), 1]
        expected.append(
            (doc_id, len(all_tokens), len(ids), np.array(ids, "<u4").tobytes())
        )
        doc_offsets += [(doc_id, offset) for offset in range(len(ids))]
        all_tokens += ids
    assert [
        tuple(r.values()) for r in collect_rows(store.documents().orderBy("start"))
    ] == expected
    assert (
        sorted(map(tuple, store.access(5, 40_000).collect()))
        == list(enumerate(all_tokens))[5:40_000]
    )
    token = all_tokens[1000]
    counts = dict(store.count([1, token, 49_000]).collect())
    assert counts == {1: all_tokens.count(1), token: all_tokens.count(token), 49_000: 0}
    occurrences = [
        (i, *doc_offsets[i])
        for i, candidate in enumerate(all_tokens)
        if candidate == token
    ]
    assert sorted(map(tuple, store.occurrences(token).collect())) == occurrences


def test_empty_store_has_no_documents(spark, tmp_path, tokenizer_path):
    encoder = DocumentEncoder(spark, tokenizer_path, 1)
    assert (
        TokenStore.write(documents(spark, []), str(tmp_path), encoder)
        .documents()
        .count()
        == 0
    )


def test_job_stores_token_ids_compactly_for_sample_tables(
    spark, small_farm, tmp_path, library_ids
):
    expected, start = [], 0
    for row in sorted(
        read_stored_rows(small_farm, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array([*library_ids(row["text"]), 1], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    result_df = jobs.store_token_ids(spark, small_farm, str(tmp_path))
    assert sorted(map(tuple, result_df.collect())) == expected
    assert (
        sum(file.stat().st_size for file in (tmp_path / "shards").iterdir())
        < 1.5 * start
    )
