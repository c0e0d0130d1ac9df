"""Test lossless WARC round trips, arbitrary split sizes and synthetic adversarial archives."""

import base64
import gzip
import hashlib
import random
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import collect_row_counts, generate_text, table
from tillhouse.llm import queries
from tillhouse.llm.warc_reader import ArchiveReader, read_archives
from tillhouse.llm.warc_writer import write_archives
from tillhouse.sources.export import read_table

CAPTURE_TIME = datetime(2024, 3, 1, 12, tzinfo=UTC)


def pages(spark, rows):
    df = table(spark, rows, "page_id long, url string, html string")
    return df.withColumns({"payload": F.lit(1), "original": F.lit(2)})


def make_gzip_member(payload, level=6):
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nX-Note: two\r\n lines\r\nContent-Length: %d\r\n\r\n"
    return gzip.compress(header % len(payload) + payload + b"\r\n\r\n", level)


def read_in_splits(data, split_bytes):
    return [
        member
        for start in range(0, len(data), split_bytes)
        for member in ArchiveReader(pa.BufferReader(data)).members_in(
            start, start + split_bytes
        )
    ]


@pytest.mark.parametrize("split_bytes", [97, 1000, 70_001, 10**7])
def test_each_record_is_read_once_despite_gzip_magic_bytes_in_payloads(split_bytes):
    random_bytes = random.Random(0).randbytes
    nested = b"".join(make_gzip_member(random_bytes(300)) for _ in range(20))
    members = [
        make_gzip_member(b"first"),
        make_gzip_member(nested, level=0),
        make_gzip_member(b"\x1f\x8b\x08" * 50, level=0),
    ]
    members += [
        make_gzip_member(random_bytes(150_000)),
        make_gzip_member(gzip.compress(b"no record"), level=0),
        make_gzip_member(b""),
    ]
    actual = read_in_splits(b"".join(members), split_bytes)
    assert [record for *_, record in actual] == list(map(gzip.decompress, members))


def test_record_is_assigned_to_split_containing_its_start_offset():
    first = make_gzip_member(b"one")
    second = make_gzip_member(b"two")
    reader = ArchiveReader(pa.BufferReader(first + second))
    split_offsets = [
        n for n in range(len(first + second)) for _ in reader.members_in(n, n + 1)
    ]
    assert split_offsets == [0, len(first)]


@pytest.mark.parametrize("split_bytes", [1, 150, 10**6])
def test_corruption_is_reported_without_losing_valid_records(split_bytes):
    members = [make_gzip_member(b"record %d" % n) for n in range(4)]
    data = (
        b"junk"
        + members[0]
        + members[1]
        + members[2][:-6]
        + members[3]
        + members[0][:20]
    )
    actual = read_in_splits(data, split_bytes)
    expected = [None, members[0], members[1], None, members[3], None]
    assert [m.record for m in actual] == [
        member and gzip.decompress(member) for member in expected
    ]
    assert [m.start for m in actual] + [len(data)] == [0] + [m.end for m in actual]


def test_reads_third_party_archives_and_empty_files(spark, tmp_path):
    (tmp_path / "a b%.warc.gz").write_bytes(
        make_gzip_member(b"body\r\n\r\nmore") + b"cut"
    )
    (tmp_path / "empty.warc.gz").touch()
    valid_record, corrupt_record = (
        read_archives(spark, str(tmp_path), split_bytes=40).orderBy("offset").collect()
    )
    assert (valid_record.record_type, valid_record.payload) == (
        "resource",
        b"body\r\n\r\nmore",
    )
    assert valid_record.headers["x-note"] == "two lines"
    assert (corrupt_record.record_type, corrupt_record.length) == ("damaged", 3)


def test_payloads_are_deduplicated_and_round_trip_losslessly(spark, tmp_path):
    long_text = generate_text(1, 60_000)
    forged_header = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    rows = [
        (5, "http://a/é x\r\nWARC-Type: x", long_text),
        (6, None, long_text),
        (7, "u", forged_header),
    ]
    rows += [(8, "u", "tiny"), (9, "u", "tiny")]
    output_dir = f"{tmp_path}/new archives"
    assert (
        write_archives(
            pages(spark, rows), output_dir, CAPTURE_TIME, min_revisit_bytes=5
        )
        == 5
    )
    records = read_archives(spark, output_dir, split_bytes=9000).collect()
    records_by_page = {
        int(record.headers["warc-page-id"]): record for record in records
    }
    assert [records_by_page[n].payload.decode() for n in range(5, 10)] == [
        long_text,
        "",
        forged_header,
        "tiny",
        "tiny",
    ]
    assert (
        records_by_page[6].headers["warc-refers-to"]
        == records_by_page[5].headers["warc-record-id"]
    )
    assert (
        records_by_page[5].headers["warc-target-uri"]
        == "http://a/%C3%A9%20x%0D%0AWARC-Type:%20x"
    )
    assert records_by_page[5].headers["warc-date"] == "2024-03-01T12:00:00Z"
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, rows), output_dir, CAPTURE_TIME)


def test_archived_pages_query_handles_sample_and_edge_cases(
    spark, sample_dir, tmp_path
):
    rows = [tuple(row) for row in read_table(spark, sample_dir, "pages").collect()]
    rows += [
        (-1, None, rows[0][2]),
        (-2, "u", None),
        (-3, "u", ""),
        rows[1],
        (None, "u", ""),
    ]
    rows += [(None, "u", "no id")]
    pages(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")

    def make_expected_row(page_id, html):
        matching_ids = [
            other_id
            for other_id, _, other_html in rows
            if other_id is not None and (other_html or "") == html
        ]
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        type_and_original_id = (
            ("revisit", min(matching_ids))
            if matching_ids and min(matching_ids) != page_id
            else ("response", None)
        )
        return page_id, len(html.encode()), digest, *type_and_original_id

    actual = collect_row_counts(queries.archived_pages(spark, str(tmp_path)))
    assert actual == Counter(
        make_expected_row(page_id, html or "") for page_id, _, html in rows
    )


def test_handles_empty_input(spark, tmp_path):
    assert write_archives(pages(spark, []), f"{tmp_path}/none", CAPTURE_TIME) == 0
    assert read_archives(spark, f"{tmp_path}/none").isEmpty()
