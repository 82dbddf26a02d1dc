"""Chunked reading and writing of WARC archives."""

import base64
import gzip
import hashlib
import io
import tracemalloc
from datetime import UTC, datetime

import duckdb
import pytest

from leafline.llm import jobs, warc
from leafline.llm.warc_format import compress_records, read_chunks
from leafline.operators.small_tables import create_local_table
from tests.llm.rows import make_prose, with_conflicting_columns
from tests.support import assert_rows_equal, collect_by_key, collect_rows

CAPTURE_TIME = datetime(2026, 3, 15, tzinfo=UTC)
# Synthetic test data. The URL of page 5 and the HTML of page 6 attempt WARC header injection.
PAGES = [
    (3, "http://a.example/", "<p>é語</p>"),
    (1, "http://b.example/", "<p>é語</p>"),
    (2, None, None),
    (4, "", ""),
    (5, "http://c.example/\r\nWARC-Type: revisit", make_prose(0, 3000)),
    (6, "http://d.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"),
    (7, "http://e.example/", "x" * 200),
]


def sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_test_archives(spark, path, rows, **options):
    pages_df = with_conflicting_columns(
        create_local_table(spark, "page_id bigint, url string, html string", rows)
    )
    chunks_df = warc.pages_to_chunks(pages_df, CAPTURE_TIME, chunk_bytes=100, **options)
    return warc.write_archives(chunks_df, str(path), archive_bytes=500)


def test_payloads_round_trip_in_small_chunks_with_running_digests(spark, tmp_path):
    manifest_df = write_test_archives(
        spark, tmp_path, [*PAGES, PAGES[0], (None, "http://f.example/", "lost")]
    )
    chunks_df = warc.read_archives(manifest_df, str(tmp_path), chunk_bytes=50)
    index = collect_by_key(warc.build_record_index(chunks_df), "record_id")
    rows = collect_rows(chunks_df)
    assert len(index) == len(PAGES) and max(len(row["data"]) for row in rows) == 50
    for page_id, _, html in PAGES:
        record_id, payload = f"{warc.PAGE_URN}{page_id}", (html or "").encode()
        original_id = {3: 1, 4: 2}.get(page_id)
        record = index[record_id]
        assert (record["payload_bytes"], record["payload_digest"]) == (
            len(payload),
            sha1(payload),
        )
        assert record["refers_to"] == (original_id and f"{warc.PAGE_URN}{original_id}")
        assert record["record_type"] == ("revisit" if original_id else "response")
        reassembled = b""
        for chunk_number, chunk in enumerate(
            row for row in rows if row["record_id"] == record_id
        ):
            reassembled += chunk["data"]
            assert (chunk["chunk_number"], chunk["digest_so_far"]) == (
                chunk_number,
                sha1(reassembled),
            )
        assert (reassembled, record["intact"]) == (
            (b"", None) if original_id else (payload, True)
        )


def test_chunks_can_be_rearchived_and_small_payloads_are_not_deduplicated(
    spark, tmp_path
):
    first_dir = str(tmp_path / "first")
    second_dir = str(tmp_path / "second")
    chunks_df = warc.read_archives(
        write_test_archives(spark, first_dir, PAGES, min_revisit_bytes=1), first_dir, 64
    )
    rearchived_df = warc.read_archives(
        warc.write_archives(chunks_df, second_dir), second_dir
    )
    index = collect_by_key(warc.build_record_index(rearchived_df), "record_id")
    assert index == collect_by_key(warc.build_record_index(chunks_df), "record_id")
    assert [record_id for record_id in index if index[record_id]["refers_to"]] == [
        f"{warc.PAGE_URN}3"
    ]


def test_record_serialises_to_expected_bytes(spark, tmp_path):
    (entry,) = collect_rows(
        write_test_archives(spark, tmp_path, [(9, "http://a.example/", "hi")])
    )
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 2\r\n\r\n"
    http += "hi"
    assert gzip.decompress((tmp_path / entry["file"]).read_bytes()).decode() == (
        "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:leafline:page:9>\r\n"
        "WARC-Date: 2026-03-15T00:00:00Z\r\nWARC-Target-URI: http://a.example/\r\n"
        f"WARC-Payload-Digest: sha1:{sha1(b'hi')}\r\n"
        f"Content-Type: application/http;msgtype=response\r\nContent-Length: {len(http)}\r\n\r\n"
        f"{http}\r\n\r\n"
    )


def test_handles_heavily_duplicated_payload_and_empty_input(spark, tmp_path):
    skewed_dir = str(tmp_path / "hot")
    empty_dir = str(tmp_path / "empty")
    manifest_df = write_test_archives(
        spark, skewed_dir, [(i, "u", "same") for i in range(5, 305)]
    )
    counts_df = (
        warc.build_record_index(warc.read_archives(manifest_df, skewed_dir))
        .groupBy("refers_to")
        .count()
    )
    assert dict(counts_df.collect()) == {None: 1, f"{warc.PAGE_URN}5": 299}
    assert (
        warc.read_archives(write_test_archives(spark, empty_dir, []), empty_dir).count()
        == 0
    )


def test_reads_large_third_party_record_in_bounded_memory():
    size = 40 << 20
    header = b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: %d\r\n\r\n" % size
    archive = gzip.compress(header + bytes(size) + b"\r\n\r\n", 1)
    tracemalloc.start()
    for chunk in read_chunks(gzip.GzipFile(fileobj=io.BytesIO(archive)), 1 << 16):
        last_chunk = chunk
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (last_chunk["bytes_so_far"], last_chunk["digest_so_far"]) == (
        size,
        sha1(bytes(size)),
    )
    assert peak_bytes < 2 << 20


def test_raises_on_truncated_archives_and_out_of_order_chunks():
    with pytest.raises(EOFError):
        list(read_chunks(io.BytesIO(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort"), 4))
    with pytest.raises(ValueError, match="out of order"):
        list(compress_records([{"record_id": "urn:x", "chunk_number": 1}], 1))


def test_job_matches_reference_sql(spark, small_farm):
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW pages AS FROM '{small_farm}/pages.parquet'")
        expected = connection.sql(jobs.ARCHIVE_PAGES_SQL).to_arrow_table().to_pylist()
    assert_rows_equal(collect_rows(jobs.archive_pages(spark, small_farm)), expected)
