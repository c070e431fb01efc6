"""Tests that pages round-trip through chunked WARC writes and reads byte for byte."""

import gzip
import hashlib
import io
import tracemalloc
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import to_multiset, create_df, rows, run_duckdb_sql, to_tuples
from tillhouse.llm import queries
from tillhouse.llm.queries_sql import WARC_ROUND_TRIP
from tillhouse.llm.warc import (
    build_page_chunks,
    read_archives,
    read_records,
    build_record_index,
    write_archives,
    write_records,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def make_chunk_rows(chunk_data: bytes, num_chunks: int):
    digest = hashlib.sha1()
    for _ in range(num_chunks):
        digest.update(chunk_data)
    record = {
        "record_id": "<urn:x:1>",
        "record_type": "response",
        "page_id": 1,
        "url": None,
        "refers_to": None,
    }
    payload = {
        "payload_bytes": len(chunk_data) * num_chunks,
        "payload_digest": digest.hexdigest(),
        "data": chunk_data,
    }
    return [record | payload] * num_chunks


def test_job_matches_sql_on_edge_case_pages(spark, tmp_path):
    duplicate_html = generate_text(1, 30_000)
    boundary_html = "é" * 500
    # Synthetic payloads and URLs that resemble WARC syntax.
    records = [
        *(
            (page_id, f"http://example.com/{page_id}", text)
            for page_id, text in enumerate(EDGE_CASE_TEXTS)
        ),
        *(
            (page_id, "http://example.com/a b\r\nWARC-Type: x", duplicate_html)
            for page_id in (20, 21, 21, 22, 22, None, -5)
        ),
        *(
            (30, None, boundary_html),
            (31, "", boundary_html),
            (32, "é", "x" * 999),
            (33, "é", "x" * 999),
        ),
        (None, None, "y" * 2000),
        (40, None, "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, records), "record_id", "original", "data"
    ).repartition(3)
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    actual_df = queries.warc_round_trip(
        spark, str(tmp_path), target=str(tmp_path / "an archive")
    )
    assert to_multiset(actual_df) == Counter(
        to_tuples(run_duckdb_sql(str(tmp_path), WARC_ROUND_TRIP))
    )


def test_shuffled_chunks_are_reassembled_with_running_digests(spark, tmp_path):
    payload = generate_text(1, 2000, "é ka 日").encode()
    archive_path = str(tmp_path / "archive")
    chunks_df = build_page_chunks(
        create_df(spark, PAGES_SCHEMA, [(1, "u", payload.decode()), (2, "v", "small")]),
        chunk_bytes=100,
    )
    assert (
        write_archives(chunks_df.union(chunks_df).orderBy(F.rand(1)), archive_path) == 2
    )
    chunk_rows = (
        read_archives(spark, archive_path, chunk_bytes=777)
        .filter("page_id = 1")
        .orderBy("chunk_no")
        .collect()
    )
    assert b"".join(row.data for row in chunk_rows) == payload
    assert [row.is_last for row in chunk_rows] == [False] * (len(chunk_rows) - 1) + [
        True
    ]
    assert all(
        row.digest_so_far == hashlib.sha1(payload[: row.bytes_so_far]).hexdigest()
        for row in chunk_rows
    )
    with pytest.raises(FileExistsError):
        write_archives(chunks_df, archive_path)


def test_large_record_is_streamed_with_bounded_memory():
    sink = io.BytesIO()
    chunks = make_chunk_rows(b"x" * 65_536, 512)
    tracemalloc.start()
    write_records(iter(chunks), sink, "2020-01-01T00:00:00Z")
    sink.seek(0)
    chunk_count = sum(1 for _ in read_records(gzip.GzipFile(fileobj=sink), 65_536))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert chunk_count == 512 and peak_bytes < 2 << 20


def test_corrupt_or_incomplete_records_raise():
    sink = io.BytesIO()
    write_records(iter(make_chunk_rows(b"payload", 3)), sink, "2020-01-01T00:00:00Z")
    archive = gzip.decompress(sink.getvalue())
    # Deliberately corrupted archives.
    for corrupted in (
        archive.replace(b"payloadpayload", b"payloadPAYLOAD"),
        archive[:-10],
        archive[:20],
        b"x" + archive,
    ):
        with pytest.raises(ValueError):
            list(read_records(io.BytesIO(corrupted), 5))
    with pytest.raises(ValueError, match="add up"):
        write_records(
            iter(make_chunk_rows(b"payload", 3)[:2]),
            io.BytesIO(),
            "2020-01-01T00:00:00Z",
        )


def test_empty_table(spark, tmp_path):
    assert (
        write_archives(
            build_page_chunks(create_df(spark, PAGES_SCHEMA, [])),
            str(tmp_path / "archive"),
        )
        == 0
    )
    assert (
        rows(build_record_index(read_archives(spark, str(tmp_path / "archive")))) == []
    )
