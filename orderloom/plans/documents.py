"""End-to-end workflow that converts uploads into orders, accepted items and review items."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators import orders
from orderloom.operators.cleaning import (
    clean_fragments,
    clean_table_rows,
    with_catalog_id,
)
from orderloom.operators.headers import PENDING, normalize_header
from orderloom.operators.intake import (
    PDF,
    PHOTO,
    classify_uploads,
    replace_content_with_size,
)
from orderloom.operators.matching import (
    DEFAULT_THRESHOLDS,
    MATCH_COLUMNS,
    MATCHED,
    Thresholds,
    match_lines,
    route_items,
)
from orderloom.operators.skew import deduplicate_by_key
from orderloom.operators.tables import rejected_rows
from orderloom.plans.extract import save_extract_stage
from orderloom.plans.table_lines import build_named_rows
from orderloom.sinks.exports import MatchedCsvExport, OrdersJsonExport
from orderloom.sinks.notices import enqueue_item_notices, enqueue_order_notices
from orderloom.sinks.outputs import Outputs
from orderloom.sources.inputs import Inputs
from orderloom.workspace import materialize, run_concurrently

# Outcomes that set the entire order's status to pending.
_REVIEW_OUTCOMES = ("blank", "unmatched")


@dataclass(frozen=True)
class DocumentBatch:
    """Intermediate headers and lines for a batch of documents.

    ``headers`` has a row for every document with any recognised content, even if it has no lines.
    """

    headers: DataFrame
    lines: DataFrame


# Each handler converts the uploads of one mode into headers and typed lines with a ``source`` column.
BranchHandlers = Mapping[str, Callable[[DataFrame, Inputs, Outputs], DocumentBatch]]


def _read_pdfs(uploads: DataFrame, inputs: Inputs, outputs: Outputs) -> DocumentBatch:
    raw_rows, raw_headers = save_extract_stage(
        inputs.read("ocr_pages", uploads), outputs
    )
    named_rows = materialize(build_named_rows(raw_rows))
    lines, _ = run_concurrently(
        inputs.spark,
        lambda: clean_table_rows(
            named_rows,
            uploads,
            inputs.read("catalog_rows"),
            inputs.read("text_variants"),
        ),
        lambda: outputs["rejects/rows"].replace(rejected_rows(named_rows)),
    )
    return DocumentBatch(
        normalize_header(raw_headers), lines.withColumn("source", F.lit("rules"))
    )


def _read_photos(uploads: DataFrame, inputs: Inputs, outputs: Outputs) -> DocumentBatch:
    text_lines = outputs["extract/text_lines"].replace(
        inputs.read("text_lines", uploads)
    )
    lines = with_catalog_id(
        clean_fragments(text_lines, inputs.read("text_variants")), uploads
    )
    return DocumentBatch(
        orders.with_null_header(text_lines).distinct(),
        lines.withColumn("source", F.lit("rules")),
    )


_RULE_BASED_BRANCHES: BranchHandlers = {PDF: _read_pdfs, PHOTO: _read_photos}


def read_classified_uploads(inputs: Inputs) -> DataFrame:
    """Return deduplicated uploads with their ``mode`` or rejection ``reason``, without reading their content."""
    return materialize(classify_uploads(inputs.read("uploads").drop("content")))


def run_stages(
    uploads: DataFrame,
    inputs: Inputs,
    outputs: Outputs,
    thresholds: Thresholds,
    branches: BranchHandlers = _RULE_BASED_BRANCHES,
) -> DocumentBatch:
    """Extract, transform and match classified ``uploads``, saving each stage. Return headers and routed lines.

    The branches are unioned before matching so that each distinct name is matched only once. Headers
    are materialized so that downstream exports and notices do not recompute them.
    """
    lines_table = outputs["transform/lines"]

    def run_branch(mode: str) -> list[DataFrame]:
        batch = branches[mode](uploads.where(F.col("mode") == mode), inputs, outputs)
        headers, lines = (
            df.withColumn("mode", F.lit(mode)) for df in (batch.headers, batch.lines)
        )
        return [headers, lines.select(*lines_table.columns)]

    results = run_concurrently(
        inputs.spark, *(partial(run_branch, mode) for mode in branches)
    )
    headers, lines = (
        reduce(DataFrame.union, branch_dfs) for branch_dfs in zip(*results)
    )
    lines, headers = run_concurrently(
        inputs.spark, lambda: lines_table.replace(lines), lambda: materialize(headers)
    )
    items = route_items(
        match_lines(lines, inputs.read("catalog_rows"), thresholds), thresholds
    )
    return DocumentBatch(headers, outputs["match/items"].replace(items))


def export_orders(
    batch: DocumentBatch,
    uploads: DataFrame,
    outputs: Outputs,
    batch_id: int | None = None,
) -> None:
    """Export each document as one JSON object."""
    nested_orders = orders.with_upload_metadata(
        orders.attach_order_items(batch.headers, batch.lines), uploads
    )
    OrdersJsonExport.under(outputs).write(nested_orders, batch_id)


def export_accepted(
    batch: DocumentBatch, outputs: Outputs, batch_id: int | None = None
) -> None:
    """Export the accepted items as CSV."""
    MatchedCsvExport.under(outputs).write(
        batch.lines.where(F.col("route") == MATCHED), batch_id
    )


def unrecognised_uploads(batch: DocumentBatch, uploads: DataFrame) -> DataFrame:
    """Return the valid uploads that produced no order, with a rejection ``reason``."""
    unrecognised = uploads.where("reason IS NULL").join(
        batch.headers, "doc_id", "left_anti"
    )
    return unrecognised.withColumn("reason", F.lit("nothing_recognised"))


def publish_outputs(batch: DocumentBatch, uploads: DataFrame, outputs: Outputs) -> None:
    """Overwrite the exports, the item notices and the reject tables for uploads that produced no order."""
    run_concurrently(
        outputs.spark,
        lambda: export_orders(batch, uploads, outputs),
        lambda: export_accepted(batch, outputs),
        lambda: enqueue_item_notices(batch.lines, batch.headers, outputs),
        lambda: outputs["rejects/uploads"].replace(uploads.where("reason IS NOT NULL")),
        lambda: outputs["rejects/unrecognised_uploads"].replace(
            unrecognised_uploads(batch, uploads)
        ),
    )


def build_order_lines(batch: DocumentBatch) -> DataFrame:
    """Join each line to its order's header and total. An order without lines yields one row with null line columns."""
    order_headers = batch.headers.join(
        orders.sum_order_amounts(batch.lines), "doc_id", "left"
    ).fillna({"prices": 0.0})
    return orders.left_join_document_rows(order_headers, batch.lines.drop("mode"))


def run_workflow(
    inputs: Inputs, outputs: Outputs, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Run the ``process_documents`` workflow on inputs that may come from multiple locations."""
    uploads = read_classified_uploads(inputs)
    batch = run_stages(uploads, inputs, outputs, thresholds)
    publish_outputs(batch, uploads, outputs)
    return batch.lines.drop("price", "source")


def process_documents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Convert uploaded PDFs and photos into orders and return their routed items.

    Saves every stage, records rejected and unrecognised uploads and rejected rows, exports the orders as
    JSON and the accepted items as CSV, and queues the other items for review. A rerun overwrites these outputs.
    """
    return run_workflow(
        Inputs(spark, input_dir), Outputs.at(spark, output_dir), thresholds
    )


def _summarize_upload_outcomes(uploads: DataFrame, batch: DocumentBatch) -> DataFrame:
    """Return each upload's ``outcome``, item counts and header fields, including the final status."""
    counts = orders.order_totals(batch.lines).selectExpr(
        "doc_id", "line_count AS item_count", "review_count"
    )
    outcome_sql = """CASE WHEN reason IS NOT NULL THEN 'refused'
                      WHEN size_bytes > 0 AND read_as IS NULL THEN 'unrecognised'
                      WHEN item_count = 0 THEN 'blank'
                      WHEN review_count = item_count THEN 'unmatched'
                      WHEN review_count > 0 THEN 'partial' ELSE 'accepted' END"""
    return (
        uploads.join(
            batch.headers.withColumnRenamed("mode", "read_as"), "doc_id", "left"
        )
        .join(counts, "doc_id", "left")
        .fillna(0, ["item_count", "review_count"])
        .withColumn("outcome", F.expr(outcome_sql))
        .withColumn(
            "status",
            F.when(F.col("outcome").isin(*_REVIEW_OUTCOMES), PENDING).otherwise(
                F.col("status")
            ),
        )
    )


def order_outcomes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run the workflow and return the outcome of every upload.

    An upload is ``refused``, ``unrecognised`` (non-empty, but with no recognised content yet), or an order
    that is ``blank``, ``unmatched`` (every item needs review), ``partial`` or ``accepted``. Blank and
    unmatched orders are exported as pending and get an order-level notice. Status and total are read back
    from the export, and notice counts come from the review queues.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs.at(spark, output_dir)
    uploads = materialize(
        classify_uploads(
            deduplicate_by_key(
                replace_content_with_size(inputs.deliveries("uploads")), ["doc_id"]
            )
        )
    )
    batch = run_stages(uploads, inputs, outputs, thresholds)
    outcomes = outputs["orders/outcomes"].replace(
        _summarize_upload_outcomes(uploads, batch)
    )
    order_batch = DocumentBatch(
        outcomes.where("outcome NOT IN ('refused', 'unrecognised')"), batch.lines
    )
    review_orders = outcomes.where(
        F.col("outcome").isin(*_REVIEW_OUTCOMES)
    ).withColumnRenamed("outcome", "cause")
    run_concurrently(
        spark,
        lambda: publish_outputs(order_batch, uploads, outputs),
        lambda: enqueue_order_notices(review_orders, _REVIEW_OUTCOMES, outputs),
    )
    queues = (
        outputs[f"review/{name}"].read().select("doc_id")
        for name in ("item_notices", "order_notices")
    )
    notice_counts = (
        reduce(DataFrame.union, queues)
        .groupBy("doc_id")
        .agg(F.count("*").alias("notice_count"))
    )
    return (
        outcomes.drop("status")
        .join(
            OrdersJsonExport.under(outputs).read().select("doc_id", "status", "prices"),
            "doc_id",
            "left",
        )
        .join(notice_counts, "doc_id", "left")
        .fillna(0, ["notice_count"])
        .select(
            "doc_id",
            "outcome",
            "status",
            "prices",
            "item_count",
            "review_count",
            "notice_count",
        )
    )


def _run_branch(
    mode: str, inputs: Inputs, outputs: Outputs, thresholds: Thresholds
) -> DataFrame:
    """Run one branch, export its orders and return the order lines (see ``build_order_lines``)."""
    uploads = read_classified_uploads(inputs)
    batch = run_stages(
        uploads, inputs, outputs, thresholds, {mode: _RULE_BASED_BRANCHES[mode]}
    )
    export_orders(batch, uploads, outputs)
    return build_order_lines(batch).select(
        "doc_id", "idx", *orders.HEADER_FIELDS, "prices", "quantity", *MATCH_COLUMNS
    )


def pdf_to_orders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run the workflow for PDFs only. Return one row per line, or a single row for an order without lines."""
    return _run_branch(
        PDF, Inputs(spark, input_dir), Outputs.at(spark, output_dir), thresholds
    )


def image_to_orders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run the workflow for photos only. Photos have no header, so the header columns are dropped."""
    order_lines = _run_branch(
        PHOTO, Inputs(spark, input_dir), Outputs.at(spark, output_dir), thresholds
    )
    return order_lines.drop(*orders.HEADER_FIELDS)
