"""Read and write WARC archives as a table of chunks, keyed by record id and chunk number.

A payload of any size is split into consecutive rows of bounded size, and the reader keeps a running
length and SHA-1 across them. An empty payload, such as a revisit's, is a single empty chunk.
Digests are upper-case base32 with no algorithm prefix.

An archive folder contains ``.warc.gz`` files under ``archives`` and the Parquet table ``manifest``.
Only files listed in the manifest belong to the archive, so orphan files from a lost executor are
ignored.
"""

import gzip
import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from leafline.llm.warc_format import compress_records, read_chunks
from leafline.operators.batches import arrow_schema, slice_batches
from leafline.operators.repeats import deduplicate_by_key
from leafline.operators.skew import salted_join
from leafline.operators.small_tables import materialise_lookup
from leafline.session import get_parallelism
from leafline.sources.folders import Folder
from leafline.sources.tables import write_table
from leafline.workspace import checkpoint

PAGE_URN = "urn:leafline:page:"
CHUNK_BYTES = 1 << 20
_CHUNK_SCHEMA = (
    "record_id string, record_type string, date string, target_uri string, content_type string, "
    "refers_to string, payload_bytes bigint, payload_digest string, "
    "chunk_number int, is_last boolean, data binary, bytes_so_far bigint, digest_so_far string"
)
_MANIFEST_SCHEMA = "file string, n_records bigint, n_bytes bigint"
_MAX_BATCH_ROWS = 256
_MAX_BATCH_BYTES = 8 << 20
_PAYLOAD = "binary(coalesce(html, ''))"
# The base-32 digits produced by ``conv``, and the RFC 4648 alphabet.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def pages_to_chunks(
    pages: DataFrame,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Convert each page (page_id, url, html) to a chunked record with id ``PAGE_URN`` + page_id.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest
    id becomes a response record and the others become revisit records referring to it. Null html
    becomes an empty payload, and a null url becomes ``about:blank``. Rows with a null id are
    dropped, the rest are deduplicated by id, and other columns are ignored.
    """
    pages = deduplicate_by_key(pages.select("page_id", "url", "html"), "page_id")
    records = pages.join(
        _find_revisits(pages, min_revisit_bytes), "page_id", "left"
    ).selectExpr(
        f"concat('{PAGE_URN}', page_id) AS record_id",
        "if(original IS NULL, 'response', 'revisit') AS record_type",
        f"'{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}' AS date",
        "coalesce(url, 'about:blank') AS target_uri",
        "'text/html; charset=utf-8' AS content_type",
        f"concat('{PAGE_URN}', original) AS refers_to",
        f"bigint(length({_PAYLOAD})) AS payload_bytes",
        f"sha1({_PAYLOAD}) AS sha1",
        f"if(original IS NULL, {_PAYLOAD}, X'') AS payload",
    )
    last_chunk_sql = f"int((greatest(length(payload), 1) - 1) DIV {chunk_bytes})"
    data_sql = f"substr(payload, chunk_number * {chunk_bytes} + 1, {chunk_bytes})"
    return (
        records.withColumn("payload_digest", expr(_hex_to_base32("sha1")))
        .withColumn("chunk_number", expr(f"explode(sequence(0, {last_chunk_sql}))"))
        .withColumn("is_last", expr(f"chunk_number = {last_chunk_sql}"))
        .withColumn("data", expr(data_sql))
        .drop("sha1", "payload")
    )


def write_archives(
    chunks: DataFrame,
    path: str,
    archive_bytes: int = 1 << 30,
    compression_level: int = 3,
) -> DataFrame:
    """Stream response and revisit chunks into a new archive folder and return its manifest.

    A record's chunks must be contiguous and in order, as produced by ``pages_to_chunks`` and
    ``read_archives``. Files roll over at the first record boundary at or after ``archive_bytes``.
    """
    folder = Folder.at(chunks.sparkSession, path)
    schema = arrow_schema(_MANIFEST_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in slice_batches(batches, _MAX_BATCH_ROWS)
            for row in batch.to_pylist()
        )
        compressed = compress_records(rows, compression_level)
        for first_chunk in compressed:
            name = f"archives/{uuid.uuid4().hex}.warc.gz"
            n_records = 0
            n_bytes = 0
            with folder.writing(name) as sink:
                for data, is_record_end in chain([first_chunk], compressed):
                    n_records, n_bytes = (
                        n_records + is_record_end,
                        n_bytes + sink.write(data),
                    )
                    if is_record_end and n_bytes >= archive_bytes:
                        break
            yield pa.record_batch([[name], [n_records], [n_bytes]], schema)

    return write_table(
        chunks.mapInArrow(write_partition, _MANIFEST_SCHEMA), f"{path}/manifest"
    )


def read_archives(
    manifest: DataFrame, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Stream the files in ``manifest.file`` (relative to ``path``) as chunk rows.

    ``payload_bytes`` and ``payload_digest`` are the values a record declares for its full payload;
    ``bytes_so_far`` and ``digest_so_far`` are computed from the data up to and including the chunk.
    Gzipped and uncompressed files from other WARC writers are also supported.
    """
    spark = manifest.sparkSession
    schema = arrow_schema(_CHUNK_SCHEMA)
    folder = Folder.at(spark, path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (name for batch in batches for name in batch["file"].to_pylist()):
            with folder.reading(name) as raw:
                uncompressed = (
                    gzip.GzipFile(fileobj=raw, mode="rb")
                    if name.endswith(".gz")
                    else raw
                )
                for chunk_batch in _batch_chunks(
                    read_chunks(io.BufferedReader(uncompressed, 1 << 16), chunk_bytes)
                ):
                    yield pa.RecordBatch.from_pylist(chunk_batch, schema)

    return (
        manifest.select("file")
        .repartition(get_parallelism(spark))
        .mapInArrow(read_partition, _CHUNK_SCHEMA)
    )


def build_record_index(chunks: DataFrame) -> DataFrame:
    """Return one row per record read, with the length and digest of its full payload.

    Both are computed from the chunks, and ``intact`` indicates whether the computed digest matches
    the declared one. A revisit has no payload to verify, so its declared values are used.
    """
    is_revisit = "record_type = 'revisit'"
    return chunks.filter("is_last").selectExpr(
        "record_id",
        "record_type",
        "target_uri",
        "refers_to",
        f"if({is_revisit}, NULL, digest_so_far = payload_digest) AS intact",
        f"if({is_revisit}, payload_bytes, bytes_so_far) AS payload_bytes",
        f"if({is_revisit}, payload_digest, digest_so_far) AS payload_digest",
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return (page_id, original) for duplicate payloads. Uses SHA-256, as SHA-1 can be forged."""
    eligible = pages.filter(f"length({_PAYLOAD}) >= {min_bytes}")
    hashed = checkpoint(
        eligible.selectExpr("page_id", f"unhex(sha2({_PAYLOAD}, 256)) AS digest")
    )
    original_id = F.min("page_id").alias("original")
    originals = hashed.groupBy("digest").agg(original_id, count("*").alias("n"))
    duplicates = salted_join(
        hashed, originals.filter("n > 1"), ["digest"], "page_id", "inner"
    )
    return materialise_lookup(
        duplicates.filter("page_id != original").select("page_id", "original")
    )


def _hex_to_base32(hex_sql: str) -> str:
    """Build SQL that converts 40 hex digits to base32, mapping each group of 10 to 8 characters."""
    hex_groups = (f"substr({hex_sql}, {start}, 10)" for start in range(1, 41, 10))
    base32_groups = (f"lpad(conv({group}, 16, 32), 8, '0')" for group in hex_groups)
    return f"translate(concat({', '.join(base32_groups)}), '{_CONV_DIGITS}', '{_BASE32_DIGITS}')"


def _batch_chunks(chunks: Iterable[dict]) -> Iterator[list[dict]]:
    batch, n_bytes = [], 0
    for chunk in chunks:
        batch.append(chunk)
        n_bytes += len(chunk["data"])
        if n_bytes >= _MAX_BATCH_BYTES or len(batch) >= _MAX_BATCH_ROWS:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch
