"""Extract stage: convert documents and OCR pages into raw rows, raw headers and text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions import text
from orderloom.operators import layout, layout_tables, pages, tables
from orderloom.operators.headers import merge_header_saves
from orderloom.operators.intake import PDF, PHOTO, classify_uploads
from orderloom.operators.orders import left_join_document_rows
from orderloom.operators.skew import deduplicate_by_key
from orderloom.sinks.outputs import Outputs
from orderloom.sinks.table import Table
from orderloom.sources.inputs import Inputs
from orderloom.sources.recognition import (
    TableRecognizer,
    TextRecognizer,
    recognize_tables,
    recognize_text,
)
from orderloom.workspace import materialize, run_concurrently


def _save_recognition_results(
    results: DataFrame, stage_table: Table, rejects_table: Table
) -> DataFrame:
    """Save the results, keeping failures out of the stage table so the workflow skips them and the next run retries."""
    results = materialize(results)
    stage_table.append(results.where("error IS NULL"))
    return stage_table.read().unionByName(
        rejects_table.replace(results.where("error IS NOT NULL")),
        allowMissingColumns=True,
    )


def recognize_photos(
    photos: DataFrame,
    recognizer: TextRecognizer,
    outputs: Outputs,
    concurrency: int | None = None,
) -> DataFrame:
    """Run a text recogniser over the photos without saved fragments; return all fragments and this run's failures."""
    stage_table = outputs["extract/fragments"]
    fragments = recognize_text(stage_table.missing(photos), recognizer, concurrency)
    return _save_recognition_results(
        fragments, stage_table, outputs["rejects/unreadable_photos"]
    )


def recognize_pdfs(
    pdfs: DataFrame,
    recognizer: TableRecognizer,
    outputs: Outputs,
    concurrency: int | None = None,
) -> DataFrame:
    """Run a table recogniser over the PDFs without saved pages; return all pages and this run's failures."""
    stage_table = outputs["extract/pages"]
    ocr_pages = recognize_tables(stage_table.missing(pdfs), recognizer, concurrency)
    return _save_recognition_results(
        ocr_pages, stage_table, outputs["rejects/unreadable_pdfs"]
    )


def recognize_uploads(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    text_recognizer: TextRecognizer,
    table_recognizer: TableRecognizer,
    concurrency: int | None = None,
) -> DataFrame:
    """Send each valid upload to the recogniser for its file type and save the results.

    Returns the uploads that failed recognition, which are recorded as rejects and retried on the
    next run. To use the saved results downstream, pass them to ``Inputs.using``.
    """
    outputs = Outputs.at(spark, output_dir)
    uploads = classify_uploads(Inputs(spark, input_dir).deliveries("uploads"))
    photos, pdfs = (
        deduplicate_by_key(uploads.where(F.col("mode") == mode), ["doc_id"])
        for mode in (PHOTO, PDF)
    )
    fragments = recognize_photos(photos, text_recognizer, outputs, concurrency)
    results = fragments.unionByName(
        recognize_pdfs(pdfs, table_recognizer, outputs, concurrency), True
    )
    return results.where("error IS NOT NULL").select("doc_id", "error", "failure")


def save_extract_stage(ocr_pages: DataFrame, outputs: Outputs) -> list[DataFrame]:
    """Extract and save ``raw_rows`` and ``raw_headers`` from OCR pages, and return both as stored.

    A row that exceeds the maximum width does not fail the job. Its table is recorded as a reject,
    and the table's remaining rows are still processed.
    """
    raw_rows, raw_headers = run_concurrently(
        outputs.spark,
        lambda: outputs["extract/raw_rows"].replace(
            pages.html_table_rows(ocr_pages, strict=False)
        ),
        lambda: outputs["extract/raw_headers"].replace(
            pages.extract_page_headers(ocr_pages)
        ),
    )
    outputs["rejects/tables"].replace(pages.find_oversized_tables(raw_rows))
    return [raw_rows.where("cells IS NOT NULL"), raw_headers]


def extract_pdf_stage(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each PDF's raw table and header; return the table's rows with the number of header fields."""
    ocr_pages = Inputs(spark, input_dir).read("ocr_pages")
    raw_rows, raw_headers = save_extract_stage(ocr_pages, Outputs.at(spark, output_dir))
    fields = raw_headers.selectExpr("doc_id", "explode_outer(header.field) AS field")
    field_counts = fields.groupBy("doc_id").agg(
        F.expr("int(count(DISTINCT field)) AS header_fields")
    )
    rows = left_join_document_rows(
        field_counts, tables.concat_tables(raw_rows), having_rows=raw_rows
    )
    return rows.select("doc_id", "row_pos", "cells", "header_fields")


def html_table_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each row of every recognised HTML table as an array of cells."""
    return pages.html_table_rows(Inputs(spark, input_dir).read("ocr_pages"))


def non_table_text(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the text outside the first table on each page."""
    return pages.extract_non_table_text(Inputs(spark, input_dir).read("ocr_pages"))


def split_key_value(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split every ``key:value`` fragment outside the tables, without deduplicating keys."""
    entries = non_table_text(spark, input_dir).withColumn(
        "entry", text.split_key_value(F.col("fragment"))
    )
    return entries.where("entry IS NOT NULL").select(
        "doc_id", "page_no", "text_pos", "entry.*"
    )


def header_map(spark: SparkSession, input_dir: str, separators: str = ":") -> DataFrame:
    """Return each PDF's header fields, keeping the last value for duplicate keys."""
    page_headers = pages.extract_page_headers(
        Inputs(spark, input_dir).deliveries("ocr_pages"), separators
    )
    return merge_header_saves(page_headers).withColumnRenamed("save_no", "page_no")


def concat_tables(spark: SparkSession, input_dir: str) -> DataFrame:
    """Concatenate each document's tables into one ordered table with a uniform column count."""
    return tables.concat_tables(Inputs(spark, input_dir).read("raw_rows"))


def ocr_word_boxes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract words with their bounding boxes and centres from the page layouts."""
    return layout.extract_word_boxes(Inputs(spark, input_dir).read("ocr_layout"))


def layout_text_lines(
    spark: SparkSession, input_dir: str, gap: int = layout.LINE_GAP_PIXELS
) -> DataFrame:
    """Reconstruct text lines from word positions."""
    return layout.group_words_into_lines(ocr_word_boxes(spark, input_dir), gap)


def rebuild_layout_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    gap: int = layout.LINE_GAP_PIXELS,
) -> DataFrame:
    """Reconstruct table rows and cells from word positions, and flag rows that match the table recogniser's output.

    The rows are saved as ``extract/layout_rows``, which the table jobs accept in place of ``raw_rows``. They
    are built independently of ``ocr_pages``, which is only used to compute ``confirmed``.
    """
    inputs = Inputs(spark, input_dir)
    layout_rows = materialize(
        layout_tables.table_rows(
            layout.extract_word_boxes(inputs.read("ocr_layout")), gap
        )
    )
    Outputs.at(spark, output_dir)["extract/layout_rows"].replace(layout_rows)
    html_rows = pages.html_table_rows(
        inputs.read("ocr_pages", layout_rows.select("doc_id").distinct()), strict=False
    )
    return layout_tables.confirm_rows(
        layout_rows.select("doc_id", "page_no", "line_pos", "cells"), html_rows
    )
