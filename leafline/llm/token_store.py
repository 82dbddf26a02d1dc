"""Store token ids as wavelet-matrix shards that can be queried without decoding.

A store is a directory with the Parquet table ``manifest`` and one file per shard under ``shards``.
Each shard is a Zstandard-compressed NumPy archive of ``alphabet`` and ``packed`` (see
``wavelet``), ``doc_ids`` and the document ``bounds``. Only files listed in the manifest belong to
the store, so orphan files from lost executors are harmless.
"""

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline.llm.prefix_sums import with_prefix_sum
from leafline.llm.tokens import DocumentEncoder, EncodedBatch, ids_to_binary_column
from leafline.llm.wavelet import WaveletMatrix
from leafline.operators.batches import arrow_schema
from leafline.session import get_parallelism
from leafline.sources.folders import Folder
from leafline.workspace import checkpoint

_MANIFEST_SCHEMA = (
    "file string, first_doc_id bigint, part int, n_documents bigint, n_tokens bigint"
)
_DOCUMENT_BATCH_SIZE = 1024
_POSITION_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class Shard:
    """Tokens of consecutive documents, where document i spans ``bounds[i]:bounds[i + 1]``."""

    doc_ids: np.ndarray
    bounds: np.ndarray
    tokens: WaveletMatrix

    def to_bytes(self) -> bytes:
        """Serialize and compress the shard."""
        archive, matrix = io.BytesIO(), self.tokens
        doc_arrays = {"doc_ids": self.doc_ids, "bounds": self.bounds}
        np.savez(archive, alphabet=matrix.alphabet, packed=matrix.packed, **doc_arrays)
        return zstandard.ZstdCompressor(level=1, write_checksum=True).compress(
            archive.getbuffer()
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> "Shard":
        """Deserialize a shard. Corrupt data fails checksum validation."""
        with np.load(io.BytesIO(zstandard.decompress(content))) as arrays:
            bounds = arrays["bounds"]
            tokens = WaveletMatrix(
                arrays["alphabet"], arrays["packed"], int(bounds[-1])
            )
            return cls(arrays["doc_ids"], bounds, tokens)


@dataclass(frozen=True)
class TokenStore:
    """A token store at ``path``. Positions are token offsets from the start of the first shard."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        path: str,
        encoder: DocumentEncoder,
        shard_tokens: int = 1 << 23,
    ) -> "TokenStore":
        """Tokenize (doc_id, text) rows and write them to a new store in ``doc_id`` order.

        A shard is flushed after the document that brings it to at least ``shard_tokens`` tokens.
        Null text is treated as empty and produces only the end token. Rows with a null id are
        dropped. Duplicate ids are kept, since a data mix repeats documents intentionally. Other
        columns are ignored.
        """
        folder = Folder.at(documents.sparkSession, path)
        output_schema = arrow_schema(_MANIFEST_SCHEMA)

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, shard in enumerate(
                _iter_shards(encoder.encode(batches), shard_tokens)
            ):
                content = shard.to_bytes()
                first_doc_id = shard.doc_ids[0]
                shard_path = (
                    f"shards/{first_doc_id}-{xxhash.xxh128_hexdigest(content)}.npz.zst"
                )
                folder.write(shard_path, content)
                entry = (
                    shard_path,
                    first_doc_id,
                    part,
                    len(shard.doc_ids),
                    shard.tokens.length,
                )
                yield pa.record_batch([[value] for value in entry], output_schema)

        texts_df = documents.selectExpr("bigint(doc_id) AS doc_id", "text").filter(
            "doc_id IS NOT NULL"
        )
        sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
            "doc_id", "text"
        )
        files_df = checkpoint(sorted_df.mapInArrow(write_shards, _MANIFEST_SCHEMA))
        manifest_df = with_prefix_sum(
            files_df, [], ["first_doc_id", "part"], "n_tokens", "start"
        )
        manifest_df.write.parquet(f"{path}/manifest")
        return cls(documents.sparkSession, path)

    def manifest(self) -> DataFrame:
        """Return one row per shard with its file, document and token counts, and start position."""
        return self.spark.read.schema(f"{_MANIFEST_SCHEMA}, start bigint").parquet(
            f"{self.path}/manifest"
        )

    def documents(self) -> DataFrame:
        """Decode all shards into (doc_id, start, n_tokens, ids) rows."""

        def decode_shard(shard: Shard, shard_start: int) -> Iterator[Sequence]:
            token_ids = shard.tokens.decode()
            for batch_start in range(0, len(shard.doc_ids), _DOCUMENT_BATCH_SIZE):
                doc_ids = shard.doc_ids[
                    batch_start : batch_start + _DOCUMENT_BATCH_SIZE
                ]
                bounds = shard.bounds[
                    batch_start : batch_start + _DOCUMENT_BATCH_SIZE + 1
                ]
                yield doc_ids, shard_start + bounds[:-1], np.diff(
                    bounds
                ), ids_to_binary_column(token_ids, bounds)

        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return self._scan(self.manifest(), decode_shard, schema)

    def access(self, start: int, stop: int) -> DataFrame:
        """Return (position, token) rows in ``[start, stop)``, reading only overlapping shards."""

        def read_range(shard: Shard, shard_start: int) -> Iterator[Sequence]:
            for positions in _lots(
                max(start - shard_start, 0),
                min(stop - shard_start, shard.tokens.length),
            ):
                yield shard_start + positions, shard.tokens.access(positions)

        pruned_manifest_df = self.manifest().filter(
            f"start < {stop} AND start + n_tokens > {start}"
        )
        return self._scan(
            pruned_manifest_df, read_range, "position bigint, token bigint"
        )

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Return (token, occurrences) using rank queries, at one step per bit plane and shard."""
        distinct_tokens = sorted(set(tokens))

        def count_tokens(shard: Shard, _: int) -> Iterator[Sequence]:
            yield distinct_tokens, [
                shard.tokens.count(token) for token in distinct_tokens
            ]

        shard_counts_df = self._scan(
            self.manifest(), count_tokens, "token bigint, occurrences bigint"
        )
        return shard_counts_df.groupBy("token").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token: int) -> DataFrame:
        """Return (position, doc_id, offset) for each occurrence, using wavelet select queries.

        ``offset`` is relative to the start of the document.
        """

        def find_occurrences(shard: Shard, shard_start: int) -> Iterator[Sequence]:
            for ranks in _lots(0, shard.tokens.count(token)):
                positions = shard.tokens.select(token, ranks)
                doc_idx = np.searchsorted(shard.bounds, positions, side="right") - 1
                yield shard_start + positions, shard.doc_ids[
                    doc_idx
                ], positions - shard.bounds[doc_idx]

        return self._scan(
            self.manifest(),
            find_occurrences,
            "position bigint, doc_id bigint, offset bigint",
        )

    def _scan(
        self,
        files: DataFrame,
        read_fn: Callable[[Shard, int], Iterator[Sequence]],
        schema: str,
    ) -> DataFrame:
        folder = Folder.at(self.spark, self.path)
        output_schema = arrow_schema(schema)

        def scan_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                shard = Shard.from_bytes(folder.read(entry["file"]))
                for columns in read_fn(shard, entry["start"]):
                    yield pa.record_batch(list(columns), output_schema)

        partitioned_df = files.select("file", "start").repartition(
            get_parallelism(self.spark)
        )
        return partitioned_df.mapInArrow(scan_shards, schema)


def _iter_shards(
    encoded_batches: Iterable[EncodedBatch], shard_tokens: int
) -> Iterator[Shard]:
    buffer, n_buffered_tokens = [], 0

    def flush_buffer() -> Shard:
        doc_ids, lengths, token_ids = map(np.concatenate, zip(*buffer, strict=True))
        buffer.clear()
        return Shard(
            doc_ids,
            np.concatenate([[0], np.cumsum(lengths)]),
            WaveletMatrix.build(token_ids),
        )

    for batch, token_ids, bounds in encoded_batches:
        doc_ids = batch["doc_id"].to_numpy()
        while len(doc_ids):
            n_docs = min(
                len(doc_ids),
                np.searchsorted(bounds, bounds[0] + shard_tokens - n_buffered_tokens),
            )
            buffer.append(
                (
                    doc_ids[:n_docs].copy(),
                    np.diff(bounds[: n_docs + 1]),
                    token_ids[bounds[0] : bounds[n_docs]],
                )
            )
            n_buffered_tokens += bounds[n_docs] - bounds[0]
            doc_ids, bounds = doc_ids[n_docs:], bounds[n_docs:]
            if n_buffered_tokens >= shard_tokens:
                n_buffered_tokens = 0
                yield flush_buffer()
    if buffer:
        yield flush_buffer()


def _lots(start: int, stop: int) -> Iterator[np.ndarray]:
    for batch_start in range(start, stop, _POSITION_BATCH_SIZE):
        yield np.arange(batch_start, min(batch_start + _POSITION_BATCH_SIZE, stop))
