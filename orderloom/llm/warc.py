"""Write and read web archives (WARC 1.1), with an index for random access instead of full scans.

    archives/*.warc.gz   one gzip member per record, so each record can be decompressed independently
    index                Parquet: file, offset, length, URL and payload digest of each record

Select index rows with any filter or join, then pass them to ``read_records`` to fetch only those records.
Nearby byte ranges are coalesced to reduce the number of reads.
"""

import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import UTC, datetime
from itertools import batched, chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import shared_files
from orderloom.llm.arrays import chunk_by_weight
from orderloom.llm.frames import (
    CHUNK_BYTES,
    ddl_to_arrow_schema,
    build_record_batch,
    text_of,
)
from orderloom.operators.skew import join_skewed, deduplicate_by_key, get_task_count
from orderloom.sinks.files import qualify_path
from orderloom.workspace import materialize

# Profile URI defined by WARC 1.1 for a revisit record whose payload is identical to another record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_HEADER_TERMINATOR = b"\r\n\r\n"
_INDEX_SCHEMA = (
    "page_id bigint, url string, record_type string, payload_digest string, payload_bytes bigint, "
    "file string, offset bigint, length bigint"
)
_RECORDS_SCHEMA = "page_id bigint, url string, record_type string, record_id string, refers_to_record string, payload binary"


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"


def _build_gzipped_record(
    fields: Mapping[str, object], block: bytes, gzip_level: int
) -> bytes:
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(
        header + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR,
        gzip_level,
        _GZIP_WBITS,
    )


def _build_warcinfo_record(filename: str, date: str, gzip_level: int) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(None, filename),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzipped_record(
        fields, b"software: orderloom\r\nformat: WARC File Format 1.1\r\n", gzip_level
    )


def _build_page_record(page: dict, date: str, gzip_level: int) -> bytes:
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _make_record_id(page["page_id"], page["payload_digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or NO_URL, safe="%/:?#[]@!$&'()*+,;="),
        "WARC-Payload-Digest": f"sha1:{page['payload_digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}"
    if page["record_type"] == "revisit":
        original_record_id = _make_record_id(
            page["original_id"], page["payload_digest"]
        )
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original_record_id,
            "WARC-Refers-To-Date": date,
        }
    return _build_gzipped_record(
        fields,
        http_header.encode() + _HEADER_TERMINATOR + (page["payload"] or b""),
        gzip_level,
    )


def _parse_record(gzip_member: bytes) -> tuple:
    """Parse a gzip member into a ``_RECORDS_SCHEMA`` row. Decompression fails on a checksum mismatch."""
    header, _, body = zlib.decompress(gzip_member, _GZIP_WBITS).partition(
        _HEADER_TERMINATOR
    )
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    payload = body[: int(fields["Content-Length"])].partition(_HEADER_TERMINATOR)[2]
    return (
        int(fields["Page-ID"]) if "Page-ID" in fields else None,
        fields["WARC-Target-URI"],
        fields["WARC-Type"],
        fields["WARC-Record-ID"],
        fields.get("WARC-Refers-To"),
        payload if fields["WARC-Type"] == "response" else None,
    )


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Classify each page as a response or a revisit. Only digests are shuffled to find duplicate payloads."""
    payload = text_of("html").cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        F.make_valid_utf8("url").alias("url"),
        F.sha1(payload).alias("payload_digest"),
        F.length(payload).cast("bigint").alias("payload_bytes"),
        payload.alias("payload"),
    )
    originals = materialize(
        hashed_pages.where(F.col("payload_bytes") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(F.max("page_id").alias("original_id"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    is_revisit = F.expr(
        "original_id IS NOT NULL AND page_id IS DISTINCT FROM original_id"
    )
    return (
        join_skewed(hashed_pages, originals, ["payload_digest"])
        .withColumn("record_type", F.when(is_revisit, "revisit").otherwise("response"))
        .withColumn("payload", F.when(~is_revisit, F.col("payload")))
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
    gzip_level: int = 4,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new folder and return the index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the highest ``page_id`` is stored as a
    response and the rest as revisits of it. Output rolls over to a new file on reaching ``file_bytes``.

    Null HTML is written as an empty payload, and a null or empty URL as ``NO_URL``. Invalid URI characters
    are percent-encoded in the record but not in the index. A null ``page_id`` sorts first. Duplicate rows
    each get a record, with the same record ID. Other columns are ignored. Empty input produces no archives
    and an empty index. Pages are never truncated, so each must fit in a task's memory.
    """
    spark = pages.sparkSession
    schema = ddl_to_arrow_schema(_INDEX_SCHEMA)
    archives_dir = qualify_path(spark, f"{folder}/archives")
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    get_index_fields = itemgetter(
        "page_id", "url", "record_type", "payload_digest", "payload_bytes"
    )

    def write_files(pending_pages: Iterator[dict]) -> Iterator[tuple]:
        for first_page in pending_pages:
            filename, stream = shared_files.create(archives_dir, ".warc.gz")
            with stream:
                offset = stream.write(
                    _build_warcinfo_record(filename, date, gzip_level)
                )
                for page in chain([first_page], pending_pages):
                    length = stream.write(_build_page_record(page, date, gzip_level))
                    yield *get_index_fields(page), filename, offset, length
                    offset += length
                    if offset >= file_bytes:
                        break

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_pages = (
            page
            for batch in batches
            for chunk in chunk_by_weight(
                pc.binary_length(batch["payload"]).fill_null(0).to_numpy(), CHUNK_BYTES
            )
            for page in batch[chunk].to_pylist()
        )
        for entries in batched(write_files(pending_pages), 4096):
            yield build_record_batch(schema, *zip(*entries))

    _plan_records(pages, min_revisit_bytes).mapInArrow(
        write_partition, _INDEX_SCHEMA
    ).write.parquet(f"{folder}/index")
    return read_archive_index(spark, folder)


def read_archive_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: one row per record with its page ID, URL, type, payload SHA-1 and size, and file location."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def coalesce_ranges(
    entries: Iterable[dict], max_gap: int, max_bytes: int
) -> Iterator[list[dict]]:
    """Group one file's index entries, sorted by offset, so that each group can be fetched in one range read."""
    group, group_end, group_bytes = [], 0, 0
    for entry in entries:
        gap = max(0, entry["offset"] - group_end) if group else 0
        entry_bytes = entry["length"] + entry["payload_bytes"]
        if group and (gap > max_gap or group_bytes + gap + entry_bytes > max_bytes):
            yield group
            group, gap, group_bytes = [], 0, 0
        group.append(entry)
        group_end = entry["offset"] + entry["length"]
        group_bytes = group_bytes + gap + entry_bytes
    if group:
        yield group


def read_records(
    index_rows: DataFrame,
    folder: str,
    max_gap: int = 64 << 10,
    max_bytes: int = 16 << 20,
) -> DataFrame:
    """Fetch the records for any subset of the rows returned by ``read_archive_index``.

    Records at most ``max_gap`` bytes apart are fetched in one read, as long as the byte range plus its
    decompressed payloads fits in ``max_bytes``. The output columns are ``page_id``, ``url``, ``record_type``,
    ``record_id``, ``refers_to_record`` and ``payload`` (null for revisits).
    """
    spark = index_rows.sparkSession
    schema = ddl_to_arrow_schema(_RECORDS_SCHEMA)
    archives_dir = qualify_path(spark, f"{folder}/archives")

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for filename, entries in groupby(
            (entry for batch in batches for entry in batch.to_pylist()),
            itemgetter("file"),
        ):
            with shared_files.open_random_access(archives_dir, filename) as file:
                for group in coalesce_ranges(entries, max_gap, max_bytes):
                    start = group[0]["offset"]
                    data = memoryview(
                        file.read_at(
                            group[-1]["offset"] + group[-1]["length"] - start, start
                        )
                    )
                    records = [
                        _parse_record(
                            data[entry["offset"] - start :][: entry["length"]]
                        )
                        for entry in group
                    ]
                    yield build_record_batch(schema, *zip(*records))

    byte_ranges = index_rows.select("file", "offset", "length", "payload_bytes")
    sorted_ranges = byte_ranges.repartitionByRange(
        get_task_count(spark), "file", "offset"
    ).sortWithinPartitions("file", "offset")
    return sorted_ranges.mapInArrow(read_partition, _RECORDS_SCHEMA)


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from its original response, and add that ``page_id`` as ``refers_to``.

    These columns are null if the response is not in ``records``. Trim payloads to the data you need
    first, since ``columns`` are materialized and shuffled.
    """
    records = materialize(records)
    responses = records.where("record_type = 'response'")
    originals = responses.select(
        F.expr("record_id AS refers_to_record"),
        F.expr("page_id AS refers_to"),
        *columns,
    )
    revisits = records.where("record_type = 'revisit'").drop(*columns)
    resolved = join_skewed(
        revisits,
        deduplicate_by_key(originals, ["refers_to_record"]),
        ["refers_to_record"],
    )
    return responses.unionByName(resolved, allowMissingColumns=True)
