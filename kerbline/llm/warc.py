"""Write web pages to replicated WARC 1.1 files (ISO 28500) and read them back by byte range.

Each record is a separate gzip member, as in a standard ``.warc.gz``, so any WARC tool can read the files and a task
can seek to any record. The catalog stores each record's location and the checksum of its compressed bytes.
"""

from __future__ import annotations

import gzip
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from datetime import UTC, datetime
from hashlib import sha256
from itertools import batched, chain, count, groupby, starmap
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kerbline.llm.batches import SLICE_BYTES, slice_by_size, map_arrow_batches
from kerbline.sources.files import qualify_path
from kerbline.sources.tables import write_table
from kerbline.sources.task_files import create_folder, open_file, publishing

TARGET_FILE_BYTES = 1_000_000_000
MAX_RECORDS_PER_FILE = 100_000
COMPRESSION_LEVEL = 1
GZIP_WINDOW = 16 + zlib.MAX_WBITS
SCAN_BYTES = 16 * 1024
NO_URL = "about:invalid"
END_OF_HEADERS = b"\r\n\r\n"
HTTP_OK_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n%b"
HTTP_NO_CONTENT = b"HTTP/1.1 204 No Content\r\n\r\n"
CATALOG_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record": pa.int64(),
        "page_id": pa.int64(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "sha256": pa.binary(),
    }
)
PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.binary()}
)


def write_warc(
    pages_df: DataFrame,
    replicas: Sequence[str],
    catalog_folder: str,
    captured_at: datetime | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Write one response record per ``page_id``, ``url`` and ``html`` row to each of the new replica folders.

    Returns the catalog: each record's ``file``, its index in that file as ``record``, its ``page_id``, ``offset``,
    ``length`` and ``sha256``. A file rolls over after the record that brings it to ``file_bytes``, or at 100,000
    records. The write needs no shuffle and is idempotent: a retried task writes the same bytes.

    Null HTML is stored as a "204 No Content" response and a null URL as ``about:invalid``; both read back as null.
    Spaces and control characters in a URL are percent-encoded. Duplicate rows and rows with null ids are written
    as usual. Other columns are ignored. Empty input produces empty folders and an empty catalog.
    """
    replica_uris = [create_folder(pages_df.sparkSession, folder) for folder in replicas]
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_file(name: str, rows: Iterator[dict]) -> pa.RecordBatch:
        entries, offset = [], 0
        with ExitStack() as stack:
            streams = [
                stack.enter_context(publishing(f"{uri}/{name}")) for uri in replica_uris
            ]
            for index, page in enumerate(rows):
                record_bytes = _build_response_record(
                    f"{name}#{index}", warc_date, page["url"], page["html"]
                )
                for stream in streams:
                    stream.write(record_bytes)
                entries.append(
                    (
                        name,
                        index,
                        page["page_id"],
                        offset,
                        len(record_bytes),
                        sha256(record_bytes).digest(),
                    )
                )
                offset += len(record_bytes)
                if offset >= file_bytes or len(entries) == MAX_RECORDS_PER_FILE:
                    break
        return _build_catalog_batch(entries)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for first_row, file_index in zip(rows, count()):
            yield write_file(
                f"pages-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz",
                chain([first_row], rows),
            )

    typed_df = pages_df.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(string(html)) AS html",
    )
    sorted_df = typed_df.sortWithinPartitions("page_id", "url", "html")
    return write_table(
        map_arrow_batches(
            sorted_df, write_partition, from_arrow_schema(CATALOG_SCHEMA).toDDL()
        ),
        catalog_folder,
    )


def _build_response_record(
    record_key: str, warc_date: str, url: str | None, html: bytes | None
) -> bytes:
    block = HTTP_NO_CONTENT if html is None else HTTP_OK_TEMPLATE % (len(html), html)
    digest = sha256(block).hexdigest()
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{warc_date}/{record_key}/{digest}').urn}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": (
            NO_URL
            if url is None
            else re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
        ),
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return gzip.compress(
        header_text.encode() + END_OF_HEADERS + block + END_OF_HEADERS,
        COMPRESSION_LEVEL,
        mtime=0,
    )


def catalog_files(spark: SparkSession, folder: str, catalog_folder: str) -> DataFrame:
    """Catalog a folder of ``.warc.gz`` files written by another tool, so that replicas can be audited against them.

    Their records have a null ``page_id``. A file that is already corrupt fails the job, so that its checksums are
    never recorded as valid.
    """
    uri = qualify_path(spark, folder)

    def scan_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in chain.from_iterable(batch["file"].to_pylist() for batch in batches):
            entries = (
                (name, index, None, *member)
                for index, member in enumerate(
                    _scan_gzip_members(f"{uri}/{quote(name)}")
                )
            )
            yield from map(_build_catalog_batch, batched(entries, MAX_RECORDS_PER_FILE))

    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
    )
    file_names_df = files_df.select(F.substring_index("path", "/", -1).alias("file"))
    return write_table(
        map_arrow_batches(
            file_names_df, scan_files, from_arrow_schema(CATALOG_SCHEMA).toDDL()
        ),
        catalog_folder,
    )


def _scan_gzip_members(uri: str) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, length and SHA-256 digest of each gzip member in a file."""
    with open_file(uri) as file, pa.BufferedInputStream(file, SLICE_BYTES) as stream:
        offset, chunk = 0, b""
        while chunk := chunk or stream.read(SCAN_BYTES):
            decompressor, hasher, length = zlib.decompressobj(GZIP_WINDOW), sha256(), 0
            while not decompressor.eof:
                if not (chunk := chunk or stream.read(SCAN_BYTES)):
                    raise ValueError(f"{uri} ends inside the record at byte {offset}")
                decompressor.decompress(chunk)
                consumed, chunk = (
                    chunk[: len(chunk) - len(decompressor.unused_data)],
                    decompressor.unused_data,
                )
                hasher.update(consumed)
                length += len(consumed)
            yield offset, length, hasher.digest()
            offset += length


def _build_catalog_batch(entries: Sequence[tuple]) -> pa.RecordBatch:
    return pa.record_batch(list(map(list, zip(*entries))), schema=CATALOG_SCHEMA)


def read_warc(catalog_df: DataFrame, replica: str) -> DataFrame:
    """Read the ``page_id``, ``url`` and ``html`` of the records listed in a catalog, or in any subset of one.

    ``html`` is the raw response body, or null for other record types. A corrupt record fails the job; use
    :func:`kerbline.llm.fixity.audit_replicas` to find a replica with an intact copy.
    """
    replica_uri = qualify_path(catalog_df.sparkSession, replica)

    def read_file(name: str, entries: Iterator[dict]) -> pa.RecordBatch:
        with open_file(f"{replica_uri}/{quote(name)}") as stream:
            pages = [
                {
                    **entry,
                    **_parse_record(stream.read_at(entry["length"], entry["offset"])),
                }
                for entry in entries
            ]
        return pa.RecordBatch.from_pylist(pages, PAGE_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(batch["length"].to_numpy(), SLICE_BYTES):
                yield from starmap(
                    read_file, groupby(batch[row_slice].to_pylist(), itemgetter("file"))
                )

    byte_ranges_df = catalog_df.select(
        "file", "offset", "length", "page_id"
    ).repartition("file")
    pages_df = map_arrow_batches(
        byte_ranges_df.sortWithinPartitions("file", "offset"),
        read_partition,
        from_arrow_schema(PAGE_SCHEMA).toDDL(),
    )
    return pages_df.withColumn("html", F.col("html").cast("string"))


def _parse_record(record_bytes: bytes) -> dict:
    header_bytes, _, rest = gzip.decompress(record_bytes).partition(END_OF_HEADERS)
    headers = dict(
        line.partition(": ")[::2]
        for line in header_bytes.decode(errors="replace").split("\r\n")
    )
    block = rest[: int(headers["Content-Length"])]
    url = headers.get("WARC-Target-URI", NO_URL)
    has_body = headers["WARC-Type"] == "response" and block != HTTP_NO_CONTENT
    return {
        "url": None if url == NO_URL else url,
        "html": block.partition(END_OF_HEADERS)[2] if has_body else None,
    }
