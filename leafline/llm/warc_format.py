"""Streaming reader and writer for WARC 1.1 records. Each buffers at most one payload chunk."""

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_END = b"\r\n\r\n"
_MAX_HEADER_BYTES = 64 << 20
_GZIP_WINDOW = 16 + zlib.MAX_WBITS


def compress_records(
    chunks: Iterable[Mapping], compression_level: int
) -> Iterator[tuple[bytes, bool]]:
    """Yield (``.warc.gz`` bytes, end-of-record flag) for each chunk row.

    Each record is a separate gzip member. Its chunks must be contiguous, in order and complete.
    """
    expected_key = None
    for chunk in chunks:
        if (chunk["record_id"], chunk["chunk_number"]) != (
            expected_key or (chunk["record_id"], 0)
        ):
            raise ValueError(f"the chunks of {chunk['record_id']} are out of order")
        header = b""
        if expected_key is None:
            compressor = zlib.compressobj(compression_level, wbits=_GZIP_WINDOW)
            header = compressor.compress(_format_record_headers(chunk))
        body = compressor.compress(chunk["data"])
        trailer = (
            compressor.compress(_RECORD_END) + compressor.flush()
            if chunk["is_last"]
            else b""
        )
        expected_key = (
            None
            if chunk["is_last"]
            else (chunk["record_id"], chunk["chunk_number"] + 1)
        )
        yield header + body + trailer, chunk["is_last"]
    if expected_key:
        raise ValueError(f"the last chunk of {expected_key[0]} is missing")


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield the chunk rows of an uncompressed archive. Raise if it is malformed or truncated."""
    while line := stream.readline(_MAX_HEADER_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        warc_headers, _ = _read_fields(stream, _MAX_HEADER_BYTES)
        remaining = int(warc_headers["content-length"])
        http_headers = {}
        if warc_headers.get("content-type", "").startswith("application/http"):
            http_headers, remaining = _read_fields(stream, remaining)
        metadata = _parse_record_metadata(warc_headers, http_headers, remaining)
        for chunk in _read_payload_chunks(stream, remaining, chunk_bytes):
            yield metadata | chunk


def _format_record_headers(record: Mapping) -> bytes:
    is_revisit = record["record_type"] == "revisit"
    http_fields = {
        "Content-Type": record["content_type"],
        "Content-Length": record["payload_bytes"],
    }
    http_header = _format_header("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": record["record_type"],
        "WARC-Record-ID": f"<{record['record_id']}>",
        "WARC-Date": record["date"],
        "WARC-Target-URI": record["target_uri"],
        "WARC-Payload-Digest": record["payload_digest"]
        and f"sha1:{record['payload_digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": record["refers_to"] and f"<{record['refers_to']}>",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(http_header)
        + (0 if is_revisit else record["payload_bytes"]),
    }
    return _format_header("WARC/1.1", warc_fields) + http_header


def _format_header(first_line: str, fields: Mapping) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    # Escape line breaks in values to prevent header injection.
    escaped = [line.replace("\r", "%0D").replace("\n", "%0A") for line in lines]
    return "\r\n".join([first_line, *escaped, "", ""]).encode()


def _read_fields(stream: BinaryIO, remaining: int) -> tuple[dict[str, str], int]:
    """Read header fields up to a blank line and return them with the remaining byte count."""
    fields = {}
    while line := stream.readline(min(remaining, _MAX_HEADER_BYTES)):
        remaining -= len(line)
        if not line.strip():
            break
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields, remaining


def _parse_record_metadata(
    warc_headers: Mapping[str, str], http_headers: Mapping[str, str], n_bytes: int
) -> dict:
    algorithm, _, digest = warc_headers.get("warc-payload-digest", "").partition(":")
    if warc_headers.get("warc-type") == "revisit":
        declared_length = http_headers.get("content-length", "")
        n_bytes = int(declared_length) if declared_length.isdecimal() else None
    return {
        "record_id": warc_headers.get("warc-record-id", "").strip("<>"),
        "record_type": warc_headers.get("warc-type"),
        "date": warc_headers.get("warc-date"),
        "target_uri": warc_headers.get("warc-target-uri"),
        "content_type": (http_headers or warc_headers).get("content-type"),
        "refers_to": warc_headers.get("warc-refers-to", "").strip("<>") or None,
        "payload_bytes": n_bytes,
        "payload_digest": digest if algorithm == "sha1" else None,
    }


def _read_payload_chunks(
    stream: BinaryIO, n_bytes: int, chunk_bytes: int
) -> Iterator[dict]:
    digest = hashlib.sha1(usedforsecurity=False)
    for chunk_number, start in enumerate(range(0, max(n_bytes, 1), chunk_bytes)):
        stop = min(start + chunk_bytes, n_bytes)
        data = stream.read(stop - start)
        if len(data) < stop - start:
            raise EOFError("the archive ends within a record")
        digest.update(data)
        yield {
            "chunk_number": chunk_number,
            "is_last": stop == n_bytes,
            "data": data,
            "bytes_so_far": stop,
            "digest_so_far": base64.b32encode(digest.digest()).decode(),
        }
