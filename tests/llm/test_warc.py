import base64
import gzip
import hashlib
import zlib
from datetime import datetime, timezone

import pytest

from stayline.llm import warc
from stayline.llm.warc import (
    as_captures,
    deduplicate_archives,
    resolve_revisits,
    read_archives,
    write_archives,
)
from stayline.llm.warc_records import parse_records
from tests.llm.corpus import with_clashing_columns

SCHEMA = "page_id long, url string, html string"
# Synthetic pages. One payload looks like a WARC record, and one URL attempts header injection.
PAGES = [
    (1, "http://example.org/a", "<p>twice é</p>"),
    (7, "http://example.org/b", "<p>twice é</p>"),
    (2, None, None),
    (3, "http://example.org/c\r\nWARC-Type: revisit", ""),
    (4, "http://example.org/d", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"),
    (5, "http://example.org/e", "long " * 400_000),
    (None, "http://example.org/f", "<p>twice é</p>"),
]


def round_trip(spark, output_dir, pages, **options):
    write_archives(
        as_captures(with_clashing_columns(spark.createDataFrame(pages, SCHEMA))),
        str(output_dir),
        **options,
    )
    return resolve_revisits(read_archives(spark, str(output_dir))).collect()


def test_payloads_round_trip_and_are_stored_once(spark, tmp_path):
    records = round_trip(spark, tmp_path / "out", PAGES + PAGES[:2], records_per_file=2)
    assert len(records) == len(PAGES)
    by_id = {record.capture_id: record for record in records}
    for page_id, _, html in PAGES:
        payload, record = (html or "").encode(), by_id[page_id]
        assert (record.payload, record.payload_bytes) == (payload, len(payload))
        assert (
            record.payload_digest
            == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )
    assert {
        r.capture_id: r.refers_to for r in records if r.record_type == "revisit"
    } == {1: 7, None: 7, 2: 3}
    assert (by_id[2].url, by_id[3].url) == (
        "about:blank",
        "http://example.org/c%0D%0AWARC-Type:%20revisit",
    )

    members = []
    for path in (tmp_path / "out").glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    assert [member[:10] for member in members] == [b"WARC/1.1\r\n"] * len(PAGES)
    assert sum(b"twice" in member for member in members) == 1


def test_deduplicates_across_crawls(spark, tmp_path):
    for year, ids in {2023: (1, 2), 2024: (3, 4)}.items():
        pages = spark.createDataFrame(
            [(i, f"http://example.org/{i}", "same") for i in ids], SCHEMA
        )
        captures = as_captures(
            pages,
            content_type=f"text/{year}",
            date=datetime(year, 1, 1, tzinfo=timezone.utc),
        )
        write_archives(captures, f"{tmp_path}/crawls/{year}")
    deduplicate_archives(spark, f"{tmp_path}/crawls", f"{tmp_path}/out")
    records = sorted(
        resolve_revisits(read_archives(spark, f"{tmp_path}/out")).collect()
    )
    assert [(r.capture_id, r.refers_to, r.date[:4], r.payload) for r in records] == [
        (1, 4, "2023", b"same"),
        (2, 4, "2023", b"same"),
        (3, 4, "2024", b"same"),
        (4, None, "2024", b"same"),
    ]
    assert (
        records[0].http_headers
        == b"HTTP/1.1 200 OK\r\nContent-Type: text/2023\r\nContent-Length: 4"
    )


def test_small_payloads_are_not_written_as_revisits(spark, tmp_path):
    records = round_trip(spark, tmp_path / "out", PAGES[:4], min_revisit_bytes=1)
    assert [
        record.capture_id for record in records if record.record_type == "revisit"
    ] == [1]


def test_empty_table(spark, tmp_path):
    assert round_trip(spark, tmp_path / "out", []) == []


def test_record_larger_than_one_gzip_member_round_trips():
    record = b"x" * (17 << 20)
    assert (
        gzip.decompress(warc._gzip_without_trailing_zero(record, 1) + b"\0") == record
    )


def test_rejects_truncated_record():
    # The body is deliberately shorter than its Content-Length.
    with pytest.raises(ValueError, match="stated length"):
        list(
            parse_records(
                b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 90\r\n\r\nshort\r\n\r\n"
            )
        )


def test_archive_files_respect_size_limit(spark, tmp_path):
    pages = [
        (page_id, f"http://example.org/{page_id}", f"{page_id:05}" * 2_000)
        for page_id in range(60)
    ]
    assert len(round_trip(spark, tmp_path / "out", pages, file_bytes=35_000)) == len(
        pages
    )
    assert (
        max(
            len(gzip.decompress(path.read_bytes()))
            for path in (tmp_path / "out").glob("*.warc.gz")
        )
        <= 35_000
    )
