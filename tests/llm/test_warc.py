"""Tests for WARC round trips, gzip compatibility and corrupt record handling."""

import gzip
import hashlib
import io
import random

import pytest
from pyspark.errors import PythonException

from genelean.llm import plans, warc
from genelean.llm.warc_format import (
    CorruptArchiveError,
    read_records,
    scan_records,
    write_member,
)
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.samples import generate_text, with_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string"
# Synthetic payload that mimics a WARC record boundary.
FAKE_WARC_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00"
EDGE_CASE_PAGES = [
    *((n, f"https://a.example/{n}", "é" * 500) for n in (1, 3, 3, -2, None)),
    *((n, "https://b.example/ü", "x" * 999) for n in (4, 5)),
    *((n, "https://hot.example/", generate_text(1, 400)) for n in range(100, 200)),
    (6, None, None),
    (7, "https://c.example/a b\r\nWARC-Type: revisit", ""),
    (8, "", FAKE_WARC_RECORD),
    (None, None, "y" * 1000),
    (None, None, "y" * 1000),
]


def test_archive_pages_matches_sql_on_corpus(spark, corpus_dir, duck):
    expected = duck(
        plans.ARCHIVE_PAGES_SQL, pages=plans.corpus_table(spark, corpus_dir, "pages")
    )
    assert_same_rows(plans.archive_pages(spark, corpus_dir), expected)


@pytest.mark.parametrize("rows", [EDGE_CASE_PAGES, []])
def test_archive_pages_matches_sql_on_edge_cases(
    spark, frame, tmp_path, duck, as_if_large, rows
):
    with_clashing_columns(frame(PAGES_SCHEMA, rows)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    result = collect_tuples(plans.archive_pages(spark, str(tmp_path)))
    assert_same_rows(
        result, duck(plans.ARCHIVE_PAGES_SQL, pages=frame(PAGES_SCHEMA, rows))
    )
    revisits = {
        (row[0], row[4]) for row in result if row[3] == "revisit" and row[1] == 1000
    }
    assert revisits == ({(1, 3), (-2, 3), (None, 3)} if rows else set())


@pytest.mark.parametrize("stream_above_bytes", [0, 1 << 30])
def test_payloads_round_trip_through_standard_gzip(
    spark, frame, tmp_path, stream_above_bytes
):
    rows = [(1, "https://a.example/ü", FAKE_WARC_RECORD), (2, None, "z" * 17_000_000)]
    rows.append((3, "u", generate_text(3, 30_000)))
    archive_dir = tmp_path / "with space"
    warc.write_archives(frame(PAGES_SCHEMA, rows).coalesce(1), str(archive_dir))
    records = warc.read_archives(spark, str(archive_dir), stream_above_bytes).collect()
    assert [(r.page_id, r.url, r.payload.decode()) for r in records] == rows

    (content,) = (path.read_bytes() for path in archive_dir.glob("*.warc.gz"))
    assert gzip.decompress(content).count(b"WARC-Record-ID") == 3
    assert gzip.decompress(content[records[2].offset :]).startswith(b"WARC/1.1\r\n")


def test_reads_third_party_warc_records(spark, tmp_path):
    digest = hashlib.sha1(b"hi").hexdigest()
    header = (
        f"WARC/1.0\r\nwarc-type:\r\n resource\r\nWARC-Payload-Digest: sha1:{digest}\r\n"
    )
    record = f"{header}content-length: 2\r\n\r\nhi\r\n\r\n"
    (tmp_path / "other.warc.gz").write_bytes(gzip.compress(record.encode()))
    records_df = warc.read_archives(spark, str(tmp_path))
    columns = "record_type", "page_id", "payload", "payload_digest"
    assert collect_tuples(records_df.select(*columns)) == [
        ("resource", None, b"hi", digest)
    ]


def make_gzip_replacer(old, new):
    return lambda member: gzip.compress(gzip.decompress(member).replace(old, new))


# Each case deliberately corrupts a record.
@pytest.mark.parametrize(
    "damage, complaint",
    [
        (lambda member: member[:-5], "ends inside"),
        (lambda member: member[:-8] + bytes(8), "incorrect data check"),
        (lambda member: b"junk" + member, "incorrect header check"),
        (make_gzip_replacer(b"hello", b"jello"), "warc-block-digest"),
        (make_gzip_replacer(b"Length: 5", b"Length: 4"), "Content-Length states"),
        (make_gzip_replacer(b"WARC/1.1", b"HTTP/1.1"), "no WARC header"),
        (
            make_gzip_replacer(
                b"WARC-Type", b"WARC-Payload-Digest: sha1:AAAAAAAA\r\nX"
            ),
            "warc-payload-digest",
        ),
        (make_gzip_replacer(b"hello", bytes(200_000)), "more than 100000 bytes"),
    ],
)
def test_corrupt_record_raises_with_byte_offset(damage, complaint):
    random_bytes = random.Random(1).randbytes(50_000)
    first, second = (
        write_member({"WARC-Type": "resource"}, b, 1) for b in (random_bytes, b"hello")
    )
    records = read_records(io.BytesIO(first + damage(second)), max_bytes=100_000)
    assert next(records).payload == random_bytes
    with pytest.raises(
        CorruptArchiveError, match=f"at byte {len(first)} .*{complaint}"
    ):
        next(records)


# Each case deliberately corrupts a record.
@pytest.mark.parametrize(
    "damage",
    [
        lambda member: member[:-5],
        lambda member: member[:20_000],
        lambda member: member[:-8] + bytes(8),
        lambda member: b"\x1f\x8b\x08\xff" * 9,
        *(
            lambda member, size=size: bytes(size)
            for size in range((1 << 14) - 3, (1 << 14) + 1)
        ),
        make_gzip_replacer(b"WARC/1.1", b"HTTP/1.1"),
        make_gzip_replacer(b"WARC-Type", bytes(200_000)),
    ],
)
def test_scan_recovers_valid_records_and_offsets_after_corruption(damage):
    random_bytes = random.Random(1).randbytes(50_000)
    large, small = (
        write_member({"WARC-Type": "resource"}, b, 1) for b in (random_bytes, b"hello")
    )
    members = [damage(large), small, large, damage(large), small, large[:100]]
    results = list(scan_records(io.BytesIO(b"".join(members)), max_bytes=100_000))
    payloads = [getattr(item, "payload", None) for item in results]
    assert payloads == [None, b"hello", random_bytes, None, b"hello", None]
    assert [item.offset for item in results] == [
        sum(map(len, members[:n])) for n in range(6)
    ]


def test_corruption_raises_in_strict_mode_and_is_reported_otherwise(spark, tmp_path):
    member = write_member({"WARC-Type": "resource"}, b"hello", 1)
    # Deliberately insert invalid bytes between two valid records.
    (tmp_path / "cut.warc.gz").write_bytes(member + b"junk" + member)
    with pytest.raises(
        PythonException, match=f"cut.warc.gz: The record at byte {len(member)}"
    ):
        warc.read_archives(spark, str(tmp_path)).collect()
    records_df = warc.read_archives(spark, str(tmp_path), strict=False)
    assert collect_tuples(
        records_df.selectExpr("offset", "payload", "damage IS NOT NULL")
    ) == [
        (0, b"hello", False),
        (len(member), None, True),
        (len(member) + 4, b"hello", False),
    ]
