"""Read and write WARC archives as a table of payload chunks, so that no task needs a whole record in memory.

A record is one or more rows keyed by (``record_id``, ``chunk_no``), each with the record's header fields and
a chunk of its payload in ``data``. Tasks stream those rows to and from gzip files, computing the
payload's SHA-1 incrementally.
"""

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from io import BufferedReader
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.tasks import (
    repartition_and_sort,
    map_batches,
    iter_text_slices,
    sanitize_text,
)
from tillhouse.operators.joins import join_lookup
from tillhouse.sources.filesystem import HadoopDirectory
from tillhouse.sources.scratch import materialize

CHUNK_BYTES = 64 << 10
CHUNK_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, refers_to string, "
    "chunk_no int, is_last boolean, data binary, bytes_so_far long, digest_so_far string"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n"
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
_MAX_HEADER_BYTES = 16 << 20
_BATCH_BYTES = 4 << 20
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def build_page_chunks(
    pages_df: DataFrame, min_revisit_bytes: int = 1000, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Build chunk rows for ``write_archives``, with one record per page (``page_id``, ``url``, ``html``).

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: pages with the highest id become
    responses, and the rest become revisits, which reference one of those responses and store no payload. Null
    ids sort lowest. Null html is an empty payload, stored as one empty chunk. Duplicate rows produce the
    same record, and other input columns are ignored.
    """
    payload = sanitize_text("html").cast("binary").alias("payload")
    records_df = pages_df.select(
        F.col("page_id").cast("long"), F.make_valid_utf8("url").alias("url"), payload
    )
    records_df = records_df.withColumns(
        {"payload_bytes": F.length("payload"), "payload_digest": F.sha1("payload")}
    )
    records_df = records_df.withColumn(
        "record_id", _make_record_id("page_id", "url", "payload_digest")
    )

    by_digest = records_df.filter(F.col("payload_bytes") >= min_revisit_bytes).groupBy(
        "payload_digest"
    )
    originals_df = by_digest.agg(
        F.max(F.struct("page_id", "record_id")).alias("original"),
        F.count("*").alias("n"),
    )
    records_df = records_df.join(
        materialize(originals_df.filter(F.col("n") > 1)), "payload_digest", "left"
    )

    is_revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("original.page_id")
    )
    chunk_starts = F.sequence(
        F.lit(1), F.greatest("payload_bytes", F.lit(1)), F.lit(chunk_bytes)
    )
    chunks = F.transform(
        chunk_starts, lambda start: F.col("payload").substr(start, F.lit(chunk_bytes))
    )
    return records_df.select(
        "record_id",
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        "page_id",
        "url",
        F.when(is_revisit, F.col("original.record_id")).alias("refers_to"),
        "payload_bytes",
        "payload_digest",
        F.posexplode(F.when(is_revisit, F.array(F.lit(b""))).otherwise(chunks)).alias(
            "chunk_no", "data"
        ),
    )


def write_archives(
    chunks_df: DataFrame,
    location: str,
    in_order: bool = False,
    date: datetime | None = None,
) -> int:
    """Stream chunk rows to a new directory of ``.warc.gz`` files, one per partition, and return the record count.

    ``chunks_df`` needs the columns produced by ``build_page_chunks``. Rows are deduplicated and repartitioned by
    record, unless ``in_order`` indicates that each record's chunks are already contiguous and sorted. The write
    fails if a payload doesn't match its declared size and digest. Each file is renamed into place only once
    complete, so a retried task overwrites its own output. ``date`` is the record timestamp and defaults to now.
    """
    output_dir = HadoopDirectory(chunks_df.sparkSession, location)
    if output_dir.exists("."):
        raise FileExistsError(output_dir.uri)
    output_uri = output_dir.uri
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        rows = (
            row
            for batch in batches
            for part in iter_text_slices(batch["data"])
            for row in batch[part].to_pylist()
        )
        if (first_row := next(rows, None)) is None:
            return
        fs, output_path = _resolve_filesystem(output_uri)
        fs.create_dir(output_path)
        temp_path = f"{output_path}/_draft-{uuid.uuid4().hex}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as sink:
            record_count = write_records(chain([first_row], rows), sink, timestamp)
        fs.move(
            temp_path,
            f"{output_path}/part-{TaskContext.get().partitionId():05}.warc.gz",
        )
        yield [[record_count]]

    if not in_order:
        chunks_df = repartition_and_sort(
            chunks_df.dropDuplicates(["record_id", "chunk_no"]),
            ["record_id"],
            "chunk_no",
        )
    total_records = (
        map_batches(chunks_df, write_partition, "records long")
        .agg(F.sum("records"))
        .first()[0]
    )
    output_dir.create_text("_SUCCESS", "")
    return total_records or 0


def read_archives(
    spark: SparkSession, location: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files at ``location`` into rows of ``CHUNK_SCHEMA``.

    Each row has the cumulative size and hex SHA-1 of the payload through that chunk, so a record's last row
    describes the full payload. The read fails on a truncated record or a digest mismatch.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            fs, path = _resolve_filesystem(uri)
            with fs.open_input_stream(path, compression=None) as source:
                stream = (
                    gzip.GzipFile(fileobj=source)
                    if path.endswith(".gz")
                    else BufferedReader(source)
                )
                yield from _batch_rows(read_records(stream, chunk_bytes))

    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(location)
    )
    return map_batches(files_df.select("path"), read_partition, CHUNK_SCHEMA)


def build_record_index(chunks_df: DataFrame) -> DataFrame:
    """Return one row per record read, with the size and digest of its full payload.

    A revisit inherits both from the response it references, and ``refers_to`` is set to that response's page id.
    All three are null if the response is missing from the input.
    """
    records_df = materialize(chunks_df.filter("is_last").drop("data", "url"))
    payload_info = F.struct("bytes_so_far", "digest_so_far", "page_id")
    is_revisit = F.col("record_type") == "revisit"
    targets = records_df.filter(~is_revisit).groupBy(
        F.col("record_id").alias("refers_to")
    )
    targets = targets.agg(F.max(payload_info).alias("stored"))
    revisits_df = join_lookup(
        records_df.filter(is_revisit), targets, ["refers_to"], "left"
    )
    return revisits_df.unionByName(
        records_df.filter(~is_revisit).withColumn("stored", payload_info)
    ).select(
        "page_id",
        F.col("stored.bytes_so_far").alias("payload_bytes"),
        F.col("stored.digest_so_far").alias("payload_digest"),
        "record_type",
        F.when(is_revisit, F.col("stored.page_id")).alias("refers_to"),
    )


def write_records(rows: Iterator[dict], sink: BinaryIO, date: str) -> int:
    """Write each record as a separate gzip member, one chunk at a time, and return the record count."""
    record_count = 0
    for first_row in rows:
        expected_bytes = (
            0 if first_row["record_type"] == "revisit" else first_row["payload_bytes"]
        )
        compressor = zlib.compressobj(wbits=_GZIP_WBITS)
        digest = hashlib.sha1(usedforsecurity=False)
        sink.write(compressor.compress(_build_headers(first_row, expected_bytes, date)))
        row, bytes_written = first_row, 0
        while row is not None and row["record_id"] == first_row["record_id"]:
            digest.update(row["data"])
            sink.write(compressor.compress(row["data"]))
            bytes_written += len(row["data"])
            row = next(rows, None) if bytes_written < expected_bytes else None
        if bytes_written != expected_bytes or (
            expected_bytes and digest.hexdigest() != first_row["payload_digest"]
        ):
            raise ValueError(
                f"the chunks of {first_row['record_id']} don't add up to its payload"
            )
        sink.write(compressor.compress(b"\r\n\r\n") + compressor.flush())
        record_count += 1
    return record_count


def read_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    """Parse an uncompressed WARC stream into ``CHUNK_SCHEMA`` rows. The payload of an HTTP message is its body."""
    while version_line := stream.readline(_MAX_HEADER_BYTES):
        if not version_line.strip():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version_line[:40]!r}")
        fields, _ = _read_header_fields(stream, _MAX_HEADER_BYTES)
        if not {"content-length", "warc-record-id", "warc-type"} <= fields.keys():
            raise ValueError(
                f"a WARC record lacks required fields; it has {sorted(fields)}"
            )
        payload_bytes = int(fields["content-length"])
        if fields.get("content-type", "").startswith("application/http"):
            payload_bytes -= _read_header_fields(
                stream, min(payload_bytes, _MAX_HEADER_BYTES)
            )[1]
        yield from _read_payload(stream, fields, payload_bytes, chunk_bytes)


def _read_payload(
    stream: BinaryIO, fields: dict[str, str], payload_bytes: int, chunk_bytes: int
) -> Iterator[tuple]:
    record_id = fields["warc-record-id"]
    record_type = fields["warc-type"]
    page_id = fields.get("page-id")
    header = (
        record_id,
        record_type,
        page_id and int(page_id),
        fields.get("warc-target-uri"),
        fields.get("warc-refers-to"),
    )
    digest = hashlib.sha1(usedforsecurity=False)
    for chunk_no, start in enumerate(range(0, max(payload_bytes, 1), chunk_bytes)):
        stop = min(start + chunk_bytes, payload_bytes)
        data = stream.read(stop - start)
        if len(data) < stop - start:
            raise ValueError(f"the archive ends inside {record_id}")
        digest.update(data)
        yield *header, chunk_no, stop == payload_bytes, data, stop, digest.hexdigest()
    algorithm, _, declared_digest = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    encoded_digests = (
        digest.hexdigest().upper(),
        base64.b32encode(digest.digest()).decode(),
    )
    if (
        algorithm == "SHA1"
        and record_type != "revisit"
        and "warc-truncated" not in fields
        and declared_digest not in encoded_digests
    ):
        raise ValueError(f"the payload of {record_id} doesn't match its digest")


def _read_header_fields(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Parse headers up to a blank line or ``max_bytes``. Return the fields by lower-case name and the bytes read."""
    fields, name, bytes_read = {}, "", 0
    while True:
        raw_line = stream.readline(max_bytes - bytes_read)
        bytes_read += len(raw_line)
        line = raw_line.decode(errors="replace").rstrip("\r\n")
        if not line:
            return fields, bytes_read
        if line[0] in " \t" and fields:
            fields[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip()


def _build_headers(record: dict, stored_bytes: int, date: str) -> bytes:
    """Serialise the WARC and HTTP headers. The URL is percent-encoded and defaults to ``about:blank``."""
    http_header = _HTTP_HEADER.format(length=record["payload_bytes"])
    fields = {
        "WARC-Type": record["record_type"],
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(record["url"] or "about:blank", safe=_URI_PUNCTUATION),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(record["payload_digest"])).decode(),
        "WARC-Refers-To": record["refers_to"],
        "WARC-Profile": record["refers_to"] and _REVISIT_PROFILE,
        "Page-ID": record["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + stored_bytes,
    }
    warc_header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{warc_header}\r\n{http_header}".encode()


def _make_record_id(*columns: str) -> Column:
    """Derive a deterministic version 8 UUID from the column values, so that record ids are stable across retries."""
    digest = F.sha2(F.to_json(F.struct(*columns)), 256)
    return F.regexp_replace(
        digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*$", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    return FileSystem.from_uri(quote(uri, safe=":/@").replace("s3a://", "s3://", 1))


def _batch_rows(rows: Iterable[tuple]) -> Iterator[list]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += sum(
            len(value) for value in row if isinstance(value, str | bytes)
        )
        if batch_bytes >= _BATCH_BYTES:
            yield list(zip(*batch, strict=True))
            batch, batch_bytes = [], 0
    if batch:
        yield list(zip(*batch, strict=True))
