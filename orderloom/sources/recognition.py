"""Apply user-supplied text and table recognizers to documents in parallel.

A recognizer is any picklable callable that takes a document's bytes. It is unpickled once per task,
so a callable object can lazily load and cache its model.
"""

from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.inference import call_per_row
from orderloom.schemas import PAGE_CONTENT_SCHEMA

RECOGNITION_FAILED = "recognition_failed"

TextRecognizer = Callable[[bytes], Iterable[str]]
TableRecognizer = Callable[[bytes], Iterable[Mapping[str, Any]]]


def _run_recognizer(
    documents_df: DataFrame,
    recognizer: Callable,
    element_type: str,
    concurrency: int | None,
) -> DataFrame:
    """Return one row per recognized ``element``, with its zero-based ``position``, and one row per failed document."""
    results_df = call_per_row(
        documents_df.select("doc_id", "content"),
        "content",
        lambda content: list(recognizer(content)),
        f"array<{element_type}>",
        concurrency,
    )
    error_expr = f"if(failure IS NULL, NULL, '{RECOGNITION_FAILED}') AS error"
    return (
        results_df.selectExpr("*", error_expr, "array_size(result) AS element_count")
        .selectExpr(
            "* EXCEPT (result)", "posexplode_outer(result) AS (position, element)"
        )
        .where("position IS NOT NULL OR error IS NOT NULL")
    )


def recognize_text(
    photos_df: DataFrame, recognizer: TextRecognizer, concurrency: int | None = None
) -> DataFrame:
    """Convert photos (``doc_id, content``) to ``text_lines`` rows, preserving the recognizer's fragment order.

    A photo that fails recognition produces one row at position 0, with ``error`` set and the exception in
    ``failure``.
    """
    fragments_df = _run_recognizer(photos_df, recognizer, "string", concurrency)
    return fragments_df.selectExpr(
        "doc_id",
        "coalesce(position + 1, 0) AS line_pos",
        "element AS raw",
        "error",
        "failure",
    )


def recognize_tables(
    pdfs_df: DataFrame, recognizer: TableRecognizer, concurrency: int | None = None
) -> DataFrame:
    """Convert PDFs (``doc_id, content``) to ``ocr_pages`` rows.

    The recognizer returns one mapping per page, with ``texts``, ``tables`` (each with ``html`` and
    ``texts``) and an optional ``page_no``, which defaults to the one-based position. A PDF that fails
    recognition produces one row for page 0, with ``error`` set and the exception in ``failure``.
    """
    return _run_recognizer(
        pdfs_df, recognizer, f"struct<page_no int, {PAGE_CONTENT_SCHEMA}>", concurrency
    ).select(
        "doc_id",
        F.expr("coalesce(element.page_no, position + 1, 0) AS page_no"),
        F.col("element_count").alias("page_count"),
        "element.texts",
        "element.tables",
        F.current_timestamp().alias("recognized_at"),
        "error",
        "failure",
    )
