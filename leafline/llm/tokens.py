"""Tokenize full documents inside Spark tasks.

Token ids are stored in binary columns as little-endian unsigned 32-bit integers, the format that
training data loaders read.
"""

import os
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")
_ID_LIST_TYPE = pa.list_(pa.uint32())
_TEXT_BATCH_BYTES = 4 << 20
_TOKENIZER_BATCH_BYTES = 32 << 10
_MAX_CACHE_BYTES = 64 << 20
# Synthetic text used to check whether a tokenizer encodes each word independently of its context.
_PROBE_TEXT = " The t he re's  1 2,\tun do\n\nÉ ΟΔΟΣ ́x . .\r\n's\x0b語 語\x0cend "


class EncodedBatch(NamedTuple):
    """A record batch and its token ids, where row i has ``ids[bounds[i]:bounds[i + 1]]``."""

    rows: pa.RecordBatch
    ids: np.ndarray
    bounds: np.ndarray


class DocumentEncoder:
    """Encodes documents using a ``tokenizers`` definition file and appends ``end_id`` to each.

    The file is read on the driver and broadcast, so executors don't need access to it.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str, end_id: int) -> None:
        definition = Path(tokenizer_path).read_text("utf-8")
        self._shared = spark.sparkContext.broadcast({"definition": definition})
        self._end_id = end_id

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        """Tokenize the ``text`` column inside a task, a few megabytes at a time.

        Null text is treated as empty.
        """
        # Python workers reuse broadcast values across tasks, so the word cache persists too.
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = TextEncoder(state["definition"])
        for batch in batches:
            for start, stop in _runs(batch["text"], _TEXT_BATCH_BYTES):
                rows = batch.slice(start, stop - start)
                token_lists = state["encoder"].encode(rows["text"].fill_null(""))
                bounds = token_lists.offsets.to_numpy().astype(np.int64)
                token_ids = np.insert(
                    token_lists.values.to_numpy(), bounds[1:], self._end_id
                )
                # Arrow would otherwise retain this scratch memory for the worker's lifetime.
                pa.default_memory_pool().release_unused()
                yield EncodedBatch(rows, token_ids, bounds + np.arange(len(bounds)))


class TextEncoder:
    """Produces the same token ids as the ``tokenizers`` library, without adding special tokens.

    If the tokenizer discards whitespace and encodes each word independently, token ids are cached
    per word and only cache misses are sent to the tokenizer.
    """

    def __init__(self, definition: str, memo_bytes: int = _MAX_CACHE_BYTES) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo_bytes = memo_bytes
        self._words = pa.array([], pa.string())
        self._spellings = pa.array([], _ID_LIST_TYPE)
        self.by_word = self._encodes_words_alone()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        if not self.by_word:
            return self._through_library(texts)
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        word_tokens = self._spell(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            word_tokens.offsets.take(words.offsets), word_tokens.values
        )

    def _spell(self, distinct_words: pa.Array) -> pa.ListArray:
        input_idx = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        hit_idx = np.flatnonzero(input_idx >= 0)
        cache_idx = np.full(len(distinct_words), -1)
        cache_idx[input_idx[hit_idx]] = hit_idx
        uncached_words = distinct_words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(uncached_words))
        word_tokens = pa.concat_arrays(
            [self._spellings, self._through_library(uncached_words)]
        )
        self._words, self._spellings = (
            pa.concat_arrays([self._words, uncached_words]),
            word_tokens,
        )
        # Frequent words tend to be cached early, so evict the newest half when the cache is full.
        while (
            len(self._words)
            and self._words.nbytes + self._spellings.nbytes > self._memo_bytes
        ):
            half = len(self._words) // 2
            self._words, self._spellings = self._words[:half], self._spellings[:half]
        return word_tokens.take(cache_idx)

    def _through_library(self, texts: pa.Array) -> pa.ListArray:
        encoded_batches = [pa.array([], _ID_LIST_TYPE)]
        for start, stop in _runs(texts, _TOKENIZER_BATCH_BYTES):
            batch = texts[start:stop].to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            encoded_batches.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
            )
        return pa.concat_arrays(encoded_batches)

    def _encodes_words_alone(self) -> bool:
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        text_tokens, word_tokens = (
            self._through_library(pa.array(t))
            for t in ([_PROBE_TEXT], _PROBE_TEXT.split())
        )
        return text_tokens.values == word_tokens.values and all(
            token.split() == [token] for token in added_tokens
        )


def ids_to_binary_column(token_ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary column from the slices of ``token_ids`` between consecutive ``bounds``."""
    offsets = pa.array((bounds - bounds[0]) * ID_TYPE.itemsize, pa.int32())
    data = pa.py_buffer(
        np.ascontiguousarray(token_ids[bounds[0] : bounds[-1]], ID_TYPE)
    )
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets.buffers()[1], data]
    )


def _runs(texts: pa.Array, target_bytes: int) -> Iterator[tuple[int, int]]:
    """Yield (start, stop) ranges that split ``texts`` into batches of similar byte size.

    Batches are limited to roughly ``target_bytes``, unless a single text is larger.
    """
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    if len(end_offsets):
        target_offsets = np.linspace(
            0, end_offsets[-1], 2 + end_offsets[-1] // target_bytes
        )
        batch_bounds = np.unique(
            np.searchsorted(end_offsets, target_offsets, side="right")
        ).tolist()
        yield from zip(batch_bounds, batch_bounds[1:])
