"""Read and write web pages as compressed WARC archives on any file system that Spark supports.

A null html value is written as an empty payload, and a null url is omitted from its record. Every
row becomes one record, including duplicates and rows with null ids, and payloads are never
truncated. Other columns are ignored. Empty input produces archives with no records.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, make_valid_utf8, sha1
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from genelean.llm.texts import block_ranges, sanitize_text
from genelean.llm.warc_format import (
    CorruptRange,
    CorruptArchiveError,
    Record,
    parse_digest,
    format_digest,
    read_records,
    scan_records,
    write_member,
)
from genelean.operators.blocks import map_blocks
from genelean.operators.joins import lookup
from genelean.sources import filesystem

RECORD_SCHEMA = """path string, offset long, record_type string, record_id string, page_id long,
    url string, refers_to long, payload binary, payload_bytes long, payload_digest string,
    damage string"""

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_RECORD_ID = re.compile(r"<urn:page:(-?[0-9]+):")
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES = 4 << 20
_BATCH_RECORDS = 4096


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    compression_level: int = 4,
) -> None:
    """Write ``(page_id, url, html)`` rows to a new ``output_dir``, one ``.warc.gz`` file per task.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is written as a response record and the rest as revisit records that refer to it. All rows
    with that id are responses, as are all rows of a group in which every id is null.
    ``compression_level`` is the gzip level.
    """
    payloads_df = pages.select(
        col("page_id").cast("long").alias("page_id"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("digest", sha1("payload"))
    originals_df = (
        payloads_df.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def encode_members(batch):
        for row_slice in block_ranges(batch["payload"]):
            records = (
                _build_page_record(date, **page)
                for page in batch[row_slice].to_pylist()
            )
            yield {
                "member": [
                    _strip_trailing_zero(write_member(*record, compression_level))
                    for record in records
                ]
            }

    # The text sink writes bytes unchanged and commits each task's file exactly once. It requires a
    # line separator after each row, which is used here to supply the gzip member's last byte.
    members_df = map_blocks(
        lookup(payloads_df, originals_df, "digest"), encode_members, "member binary"
    )
    members_df.select(col("member").cast("string")).write.text(
        output_dir, "none", lineSep="\0"
    )
    filesystem.change_suffix(pages.sparkSession, output_dir, ".txt", ".warc.gz")


def read_archives(
    spark: SparkSession,
    path: str,
    stream_above_bytes: int = 128 << 20,
    strict: bool = True,
) -> DataFrame:
    """Read the ``.warc.gz`` files at ``path``, returning one ``RECORD_SCHEMA`` row per record.

    Each file is read sequentially by one task, and a corrupt record fails the read with its file
    path and offset. Spark loads files of up to ``stream_above_bytes``; larger ones are streamed
    through PyArrow's file systems. A revisit has an empty ``payload``, but the size and digest of
    the original. ``page_id`` and ``refers_to`` are null in archives from other writers.

    If ``strict`` is false, each corrupt byte range becomes a row with only ``path``, ``offset`` and
    ``damage`` set, and all valid records after it are still read.
    """
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    is_large = col("length") > stream_above_bytes
    small_files_df = files_df.where(~is_large).select("path", "content")
    large_files_df = files_df.where(is_large).select("path")
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def parse_files(batches):
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                for rows in _batch_rows(
                    _read_file_rows(file_path.as_py(), content.as_py(), strict)
                ):
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return small_files_df.unionByName(
        large_files_df, allowMissingColumns=True
    ).mapInArrow(parse_files, RECORD_SCHEMA)


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: int | None,
) -> tuple[dict[str, str], bytes]:
    """Build a page's WARC headers and block. A revisit has the HTTP header but no payload."""
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _format_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Payload-Digest": format_digest(digest),
        "Content-Type": "application/http; msgtype=response",
    }
    if url is not None:
        headers["WARC-Target-URI"] = _UNSAFE_IN_HEADER.sub(
            lambda match: quote(match[0]), url
        )
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_header += b"Content-Length: %d\r\n\r\n" % len(payload)
    if original in (None, page_id):
        return headers, http_header + payload
    headers["WARC-Type"] = "revisit"
    headers["WARC-Profile"] = _REVISIT_PROFILE
    headers["WARC-Refers-To"] = _format_record_id(original, digest)
    return headers, http_header


def _format_record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}:{digest}>"


def _parse_page_id(record_id: str | None) -> int | None:
    match = _PAGE_RECORD_ID.match(record_id or "")
    return int(match[1]) if match else None


def _strip_trailing_zero(member: bytes) -> bytes:
    """Return bytes that form complete gzip members once a zero byte is appended.

    A member ends with the high byte of its uncompressed size, which is zero below 16 MiB. If it is
    nonzero, an empty member is appended and its trailing zero is stripped instead.
    """
    return member[:-1] if member[-1] == 0 else member + gzip.compress(b"", mtime=0)[:-1]


def _read_file_rows(path: str, content: bytes | None, strict: bool) -> Iterator[dict]:
    if content is None:
        fs, fs_path = FileSystem.from_uri(
            quote(re.sub("^s3a:", "s3:", path), safe="/:@")
        )
        stream = fs.open_input_stream(fs_path, compression=None, buffer_size=1 << 20)
    else:
        stream = io.BytesIO(content)
    with stream:
        try:
            for entry in read_records(stream) if strict else scan_records(stream):
                if isinstance(entry, CorruptRange):
                    yield {"path": path, "offset": entry.offset, "damage": entry.reason}
                else:
                    yield _record_to_row(path, entry)
        except CorruptArchiveError as error:
            raise CorruptArchiveError(f"{path}: {error}") from error


def _record_to_row(path: str, record: Record) -> dict:
    get_header = record.headers.get
    declared_digest = get_header("warc-payload-digest")
    payload_size = len(record.payload)
    if get_header("warc-type") == "revisit":
        content_length = record.http_headers.get("content-length", "")
        payload_size = int(content_length) if content_length.isdecimal() else None
    digest = (
        parse_digest(declared_digest)[1]
        if declared_digest
        else hashlib.sha1(record.payload).hexdigest()
    )
    return {
        "path": path,
        "offset": record.offset,
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "page_id": _parse_page_id(get_header("warc-record-id")),
        "url": get_header("warc-target-uri"),
        "refers_to": _parse_page_id(get_header("warc-refers-to")),
        "payload": record.payload,
        "payload_bytes": payload_size,
        "payload_digest": digest,
    }


def _batch_rows(rows: Iterable[dict]) -> Iterator[list[dict]]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row.get("payload", b""))
        if batch_bytes >= _BATCH_BYTES or len(batch) >= _BATCH_RECORDS:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
