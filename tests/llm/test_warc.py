"""Tests for WARC archives: round trips, file format, and selective record reads."""

import gzip
import hashlib
from pathlib import Path

import pytest

from orderloom.llm import jobs
from orderloom.llm.warc import (
    NO_URL,
    coalesce_ranges,
    read_records,
    resolve_revisits,
    write_archives,
)
from tests.llm.corpora import to_multiset, random_prose, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
# Synthetic pages, including content that mimics WARC syntax.
EDGE_CASE_PAGES = [
    (1, "http://example.com/a", "é" * 500),
    (9, "http://example.com/b", "é" * 500),
    (None, "http://example.com/c", "é" * 500),
    (2, None, "x" * 999),
    (3, "", "x" * 999),
    (4, "http://example.com/訂 單\r\nWARC-Type: revisit", None),
    (5, "http://example.com/d", ""),
    (6, "http://example.com/e", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"),
    (7, "http://example.com/f", random_prose(7, 300_000)),
    (8, "http://example.com/g", random_prose(8, 400)),
    (8, "http://example.com/g", random_prose(8, 400)),
    (0, "http://example.com/h", random_prose(8, 400)),
]


def reference_records(pages):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = max(
            other[0]
            for other in pages
            if other[0] is not None and (other[2] or "").encode() == payload
        )
        is_revisit = len(payload) >= 1000 and page_id != original_id
        yield page_id, payload, "revisit" if is_revisit else "response", (
            original_id if is_revisit else None
        )


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("warc"))
    pages_df = with_conflicting_columns(
        spark.createDataFrame(EDGE_CASE_PAGES, PAGES_SCHEMA)
    ).coalesce(2)
    return write_archives(pages_df, output_dir, file_bytes=1200), output_dir


def test_edge_case_pages_round_trip(written):
    records_df = resolve_revisits(read_records(*written))
    rows = records_df.select("page_id", "payload", "record_type", "refers_to").collect()
    assert to_multiset(rows) == to_multiset(reference_records(EDGE_CASE_PAGES))
    urls = dict(records_df.select("page_id", "url").collect())
    assert urls[2] == urls[3] == NO_URL and urls[4].endswith(
        "%20%E5%96%AE%0D%0AWARC-Type:%20revisit"
    )


def test_archives_can_be_read_sequentially_without_index(written):
    files = list(Path(written[1], "archives").iterdir())
    record_types = []
    for remaining in (gzip.decompress(file.read_bytes()) for file in files):
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            version, *lines = header.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            assert version == "WARC/1.1" and {"WARC-Record-ID", "WARC-Date"} <= set(
                fields
            )
            assert remaining[int(fields["Content-Length"]) :].startswith(b"\r\n\r\n")
            remaining = remaining[int(fields["Content-Length"]) + 4 :]
            record_types.append(fields["WARC-Type"])
    assert len(files) == record_types.count("warcinfo") > 2 and len(
        record_types
    ) == len(files) + len(EDGE_CASE_PAGES)


def test_decompresses_only_selected_ranges(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(i, f"http://example.com/{i}", random_prose(i, 30)) for i in range(40)],
        PAGES_SCHEMA,
    )
    index_df = write_archives(pages_df, str(tmp_path))
    # Corrupt the unselected records so that decompressing them would fail.
    for entry in index_df.where("page_id % 4 != 0").collect():
        with (tmp_path / "archives" / entry.file).open("r+b") as file:
            file.seek(entry.offset)
            file.write(bytes(entry.length))
    records_df = read_records(index_df.where("page_id % 4 = 0"), str(tmp_path)).select(
        "page_id", "payload"
    )
    assert dict(records_df.collect()) == {
        i: random_prose(i, 30).encode() for i in range(0, 40, 4)
    }


def test_coalesces_ranges_within_gap_and_size_limits():
    entries = [
        {"offset": offset, "length": 10, "payload_bytes": 20}
        for offset in (0, 10, 25, 35, 51, 51)
    ]
    groups = coalesce_ranges(entries, max_gap=5, max_bytes=100)
    assert [[entry["offset"] for entry in group] for group in groups] == [
        [0, 10, 25],
        [35],
        [51, 51],
    ]


def test_empty_table(spark, tmp_path):
    index_df = write_archives(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path))
    assert resolve_revisits(read_records(index_df, str(tmp_path))).collect() == []


def test_job_reports_full_payload_for_revisits(spark, tmp_path):
    spark.createDataFrame(EDGE_CASE_PAGES, PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    records = reference_records(EDGE_CASE_PAGES)
    expected = [
        (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *rest)
        for page_id, payload, *rest in records
    ]
    assert to_multiset(
        jobs.archive_pages(spark, str(tmp_path)).collect()
    ) == to_multiset(expected)
