"""Parse recognised PDF pages into raw table rows and raw headers. Parsing requires no shuffle."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.functions.html import parse_table_runs
from orderloom.functions.text import split_key_value

# A task flushes its buffered rows to the JVM once they contain this many cell runs.
RUNS_PER_BATCH = 100_000
# The maximum size of a Spark row.
MAX_ROW_BYTES = 2**31 - 16

_ROW_KEY = ("doc_id", "page_no", "table_no", "row_no")
_CELL_RUNS_SCHEMA = "doc_id bigint, page_no int, table_no int, row_no int, texts array<string>, widths array<bigint>"
# Each array element takes eight bytes plus its text, padded to a multiple of eight bytes.
_EXPANDED_BYTES_SQL = """aggregate(
    zip_with(texts, widths, (text, width) -> 8D * width * (1 + ceil(coalesce(octet_length(text), 0) / 8))),
    0D, (total, bytes) -> total + bytes)"""
_EXPANDED_CELLS_SQL = (
    "flatten(zip_with(texts, widths, (text, width) -> array_repeat(text, int(width))))"
)


def _iter_cell_runs(pages: pa.RecordBatch) -> Iterator[tuple]:
    for doc_id, page_no, tables in zip(
        *(column.to_pylist() for column in pages.columns)
    ):
        for table_no, html in enumerate(tables or (), 1):
            for row_no, runs in enumerate(parse_table_runs(html or ""), 1):
                texts, widths, _ = zip(*runs) if runs else ((), (), ())
                yield doc_id, page_no, table_no, row_no, texts, (
                    widths if sum(widths) > len(widths) else None
                )


def parse_cell_runs(pages: DataFrame) -> DataFrame:
    """Parse each table's ``tr`` elements, numbered from 1, into ``texts`` and ``widths`` (null if all are 1)."""
    schema = StructType.fromDDL(_CELL_RUNS_SCHEMA)
    batch_limit = RUNS_PER_BATCH
    row_type = pa.struct(to_arrow_schema(schema))

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for row in (row for batch in batches for row in _iter_cell_runs(batch)):
            buffer.append(row)
            if (buffer_size := buffer_size + 1 + len(row[4])) >= batch_limit:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                buffer, buffer_size = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return pages.select("doc_id", "page_no", "tables.html").mapInArrow(
        parse_batches, schema
    )


def html_table_rows(pages: DataFrame, strict: bool = True) -> DataFrame:
    """Return one ``raw_rows`` row per ``tr`` of each table, including title rows. Spans are expanded in the JVM.

    Table size is unlimited, but a single row cannot exceed Spark's 2 GB limit. If ``strict``, an oversized
    row fails the job with a message giving its location; otherwise its ``cells`` is null.
    """
    error_message = F.format_string(
        "Document %s, page %s, table %s: row %s spans more than a Spark row holds.",
        *_ROW_KEY,
    )
    cells = F.when(F.isnull("widths"), F.col("texts")).when(
        F.expr(_EXPANDED_BYTES_SQL) <= MAX_ROW_BYTES, F.expr(_EXPANDED_CELLS_SQL)
    )
    return parse_cell_runs(pages).select(
        *_ROW_KEY,
        cells.otherwise(F.raise_error(error_message) if strict else None).alias(
            "cells"
        ),
    )


def find_oversized_tables(rows: DataFrame) -> DataFrame:
    """Return the distinct tables in which ``html_table_rows`` found an oversized row, with a ``reason``."""
    return (
        rows.where("cells IS NULL")
        .selectExpr(*_ROW_KEY[:3], "'oversized_span' AS reason")
        .distinct()
    )


def summarize_tables(recognized_pages: DataFrame) -> DataFrame:
    """Reduce each recognised page's tables to their HTML and a text count. Both are null if ``error`` is set."""
    text_count_sql = "aggregate(tables.texts, 0, (total, texts) -> total + coalesce(array_size(texts), 0))"
    return recognized_pages.selectExpr(
        "doc_id",
        "page_no",
        "texts",
        "if(error IS NULL, coalesce(tables.html, array()), NULL) AS table_html",
        f"if(error IS NULL, coalesce({text_count_sql}, 0), NULL) AS table_text_count",
        "error",
    )


def _texts_outside_tables(exclude_all_tables: bool) -> Column:
    """Return the page's distinct texts outside its tables, sorted by last occurrence (``text_pos``)."""
    table_texts_sql = (
        "flatten(array_compact(tables.texts))"
        if exclude_all_tables
        else "get(tables.texts, 0)"
    )
    return F.expr(
        f"""sort_array(transform(
        array_compact(array_except(texts, coalesce({table_texts_sql}, array()))),
        text -> struct(int(size(texts) + 1 - array_position(reverse(texts), text)) AS text_pos, text AS fragment)))"""
    )


def extract_non_table_text(
    pages: DataFrame, exclude_all_tables: bool = False
) -> DataFrame:
    """Extract each page's distinct text outside its first table, or outside all tables if ``exclude_all_tables``."""
    return pages.select(
        "doc_id", "page_no", F.inline(_texts_outside_tables(exclude_all_tables))
    )


def extract_page_headers(
    pages: DataFrame, separators: str = ":", exclude_all_tables: bool = False
) -> DataFrame:
    """Extract the ``key:value`` text outside the tables as ``raw_headers``, one row per page.

    The page number is used as ``save_no``, so later pages take precedence when headers are merged. Pass
    ``separators=":："`` to also split on full-width colons.
    """
    entries = F.transform(
        _texts_outside_tables(exclude_all_tables)["fragment"],
        lambda text: split_key_value(text, separators),
    )
    return pages.select(
        "doc_id",
        F.col("page_no").alias("save_no"),
        F.array_compact(entries).alias("header"),
    )
