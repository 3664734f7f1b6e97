"""Serialize and parse WARC 1.1 records (ISO 28500), with one gzip member per record."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 14
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"

MAX_RECORD_BYTES = 1 << 30


class CorruptArchiveError(ValueError):
    """Raised when a gzip member, its record framing or a digest is invalid."""


@dataclass(frozen=True)
class Record:
    """A WARC record at byte ``offset`` of its file. All header names are lowercase."""

    offset: int
    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


@dataclass(frozen=True)
class CorruptRange:
    """A byte range starting at ``offset`` from which no valid record could be read."""

    offset: int
    reason: str


def write_member(
    headers: Mapping[str, str], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as a gzip member, adding the block digest and length to its headers."""
    digest_header = {
        "WARC-Block-Digest": format_digest(hashlib.sha1(block).hexdigest())
    }
    fields = {**headers, **digest_header, "Content-Length": len(block)}
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return gzip.compress(
        header_text.encode() + _BLANK_LINE + block + _BLANK_LINE,
        compression_level,
        mtime=0,
    )


def read_records(
    stream: BinaryIO, max_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Record]:
    """Yield validated records in file order, raising on the first corrupt record."""
    for entry in scan_records(stream, max_bytes):
        if isinstance(entry, CorruptRange):
            raise CorruptArchiveError(
                f"The record at byte {entry.offset} is damaged: {entry.reason}"
            )
        yield entry


def scan_records(
    stream: BinaryIO, max_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Record | CorruptRange]:
    """Yield validated records and corrupt ranges, holding one record in memory at a time.

    If a member fails to decompress, reading resumes at the next one that decompresses. Everything
    in between is reported as a single corrupt range.
    """
    offset, pending, resyncing = 0, b"", False
    while pending := pending or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        member = bytearray()
        chunks = []
        try:
            while not decompressor.eof:
                if not (pending := pending or stream.read(_READ_BYTES)):
                    raise ValueError("the file ends inside it")
                chunks.append(pending)
                member += decompressor.decompress(pending, max_bytes + 1 - len(member))
                pending = decompressor.unused_data
                if len(member) > max_bytes:
                    raise ValueError(f"it inflates to more than {max_bytes} bytes")
            entries = [_parse_record(bytes(member), offset)] if member else []
        except (ValueError, zlib.error) as error:
            entries = (
                [CorruptRange(offset, str(error))]
                if decompressor.eof or not resyncing
                else []
            )
        yield from entries
        if resyncing := not decompressor.eof:
            length, pending = _seek_member(b"".join(chunks), stream)
        else:
            length = sum(map(len, chunks)) - len(pending)
        offset += length


def format_digest(sha1_hex: str) -> str:
    """Convert a hex SHA-1 digest to the labelled Base32 format used in WARC headers."""
    return "sha1:" + base64.b32encode(bytes.fromhex(sha1_hex)).decode()


def parse_digest(labelled_digest: str) -> tuple[str, str]:
    """Parse a labelled Base32 or hex digest into its algorithm and lowercase hex value."""
    algorithm, _, value = labelled_digest.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    value = value.rstrip("=")
    if len(value) == 2 * hashlib.new(algorithm).digest_size:
        return algorithm, value.lower()
    return (
        algorithm,
        base64.b32decode(value + "=" * (-len(value) % 8), casefold=True).hex(),
    )


def _seek_member(consumed: bytes, stream: BinaryIO) -> tuple[int, bytes]:
    """Return the offset of the next gzip header and the bytes buffered from that point on.

    The offset is relative to the start of ``consumed``. Those bytes are searched too, because
    decompressing a truncated member reads into the next one.
    """
    skipped, buffer = 1, consumed[1:]
    while (position := buffer.find(_GZIP_MAGIC)) < 0:
        if not (chunk := stream.read(_READ_BYTES)):
            return skipped + len(buffer), b""
        overlap = buffer[1 - len(_GZIP_MAGIC) :]
        skipped = skipped + len(buffer) - len(overlap)
        buffer = overlap + chunk
    return skipped + position, buffer[position:]


def _parse_record(member: bytes, offset: int) -> Record:
    warc_header, _, body = member.partition(_BLANK_LINE)
    headers = _parse_headers(warc_header)
    if (
        not warc_header.startswith(b"WARC/1.")
        or not headers.get("content-length", "").isdigit()
    ):
        raise ValueError("it has no WARC header with a Content-Length")
    length = int(headers["content-length"])
    if body[length:] != _BLANK_LINE:
        raise ValueError(
            f"its block is not the {length} bytes that Content-Length states"
        )
    block = payload = body[:length]
    http_header = b""
    if headers.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)
    _verify_digest(headers, "warc-block-digest", block)
    # A revisit's payload digest refers to a payload stored in another record.
    if headers.get("warc-type") != "revisit":
        _verify_digest(headers, "warc-payload-digest", payload)
    return Record(offset, headers, _parse_headers(http_header), payload)


def _parse_headers(raw_header: bytes) -> dict[str, str]:
    unfolded = (
        raw_header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in fields}


def _verify_digest(
    headers: Mapping[str, str], header_name: str, content: bytes
) -> None:
    if header_name in headers:
        algorithm, expected_digest = parse_digest(headers[header_name])
        if hashlib.new(algorithm, content).hexdigest() != expected_digest:
            raise ValueError(f"its content does not match its {header_name}")
