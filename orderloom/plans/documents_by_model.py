"""End-to-end workflow that uses logged language model replies instead of rule-based repair."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators import replies
from orderloom.operators.cleaning import clean_fragments, with_catalog_id
from orderloom.operators.intake import PDF, PHOTO
from orderloom.operators.lines import index_lines, cast_amount_cells
from orderloom.operators.matching import DEFAULT_THRESHOLDS, MATCH_COLUMNS, Thresholds
from orderloom.operators.orders import HEADER_FIELDS, with_null_header
from orderloom.operators.tables import rejected_rows, unfold_rows
from orderloom.operators.validation import triage_rows
from orderloom.plans.documents import (
    DocumentBatch,
    read_classified_uploads,
    publish_outputs,
    build_order_lines,
    run_stages,
)
from orderloom.plans.headers import read_order_headers
from orderloom.plans.model_repair import save_table_lines
from orderloom.plans.table_lines import build_named_rows
from orderloom.sinks.outputs import Outputs
from orderloom.sources.inputs import Inputs
from orderloom.workspace import materialize, run_concurrently


def _get_upload_ids_in_table(
    uploads: DataFrame, inputs: Inputs, table_name: str
) -> DataFrame:
    """Return the IDs of uploads that have at least one row in the given input table."""
    return uploads.select("doc_id").join(
        inputs.deliveries(table_name).select("doc_id").distinct(), "doc_id"
    )


def _resolve_headers(
    doc_ids: DataFrame, reply_log: DataFrame, inputs: Inputs, outputs: Outputs
) -> DataFrame:
    """Return each document's header from the model, falling back to the rules if there is no usable reply."""
    header_struct = F.struct(*HEADER_FIELDS)
    model_headers = (
        replies.parse_header_replies(reply_log)
        .where("reply_id IS NOT NULL")
        .select("doc_id", header_struct.alias("by_model"))
    )
    rule_headers = read_order_headers(inputs).select(
        "doc_id", header_struct.alias("by_rule")
    )
    joined_headers = materialize(
        doc_ids.join(model_headers, "doc_id", "left").join(
            rule_headers, "doc_id", "left"
        )
    )
    outputs["rejects/unanswered_headers"].replace(
        joined_headers.where("by_model IS NULL AND by_rule IS NOT NULL")
    )
    return joined_headers.withColumn(
        "header", F.coalesce("by_model", "by_rule")
    ).select("doc_id", "header.*")


def _read_pdfs(uploads: DataFrame, inputs: Inputs, outputs: Outputs) -> DocumentBatch:
    named_rows = materialize(build_named_rows(inputs.read("raw_rows", uploads)))
    reply_log = inputs.read("model_replies", uploads)
    headers, lines, _ = run_concurrently(
        inputs.spark,
        lambda: _resolve_headers(
            _get_upload_ids_in_table(uploads, inputs, "raw_rows"),
            reply_log,
            inputs,
            outputs,
        ),
        lambda: save_table_lines(
            triage_rows(unfold_rows(named_rows)), reply_log, outputs
        ),
        lambda: outputs["rejects/rows"].replace(rejected_rows(named_rows)),
    )
    return DocumentBatch(headers, with_catalog_id(index_lines(lines), uploads))


def _read_photos(uploads: DataFrame, inputs: Inputs, outputs: Outputs) -> DocumentBatch:
    latest_replies = replies.get_latest_goods_replies(
        inputs.read("model_replies", uploads)
    )
    photos = materialize(
        _get_upload_ids_in_table(uploads, inputs, "text_lines").join(
            latest_replies, "doc_id", "left"
        )
    )
    unparsed_photos = outputs["rejects/unparsed_documents"].replace(
        photos.where("winner IS NULL").fillna(0)
    )
    model_lines = cast_amount_cells(replies.explode_goods_lines(photos)).withColumn(
        "source", F.lit("model")
    )
    rule_lines = clean_fragments(
        inputs.read("text_lines", unparsed_photos), inputs.read("text_variants")
    )
    lines = model_lines.unionByName(
        rule_lines.withColumn("source", F.lit("unrepaired")), allowMissingColumns=True
    )
    return DocumentBatch(with_null_header(photos), with_catalog_id(lines, uploads))


def run_workflow_by_model(
    inputs: Inputs, outputs: Outputs, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Run ``process_documents_by_model`` on inputs from multiple locations, such as the ``repair_with_model`` log."""
    uploads = read_classified_uploads(inputs)
    batch = run_stages(
        uploads, inputs, outputs, thresholds, {PDF: _read_pdfs, PHOTO: _read_photos}
    )
    publish_outputs(batch, uploads, outputs)
    order_columns = "doc_id", "idx", "mode", *HEADER_FIELDS, "prices"
    return build_order_lines(batch).select(
        *order_columns, "source", "quantity", *MATCH_COLUMNS, "route"
    )


def process_documents_by_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    reply_log: str | None = None,
) -> DataFrame:
    """Convert saved table rows, photo text and model replies into orders and return their lines.

    The latest usable reply supplies a repaired row, a photo's items or a header. Without one, rows are
    left unchanged, photos and headers fall back to the rules, and each case is recorded for retry. Writes
    the same outputs as ``process_documents``. An order without lines yields one row with null line columns.
    ``reply_log`` is the path of a Parquet table that overrides ``model_replies`` in ``input_dir``.
    """
    inputs = Inputs(
        spark,
        input_dir,
        {"model_replies": spark.read.parquet(reply_log)} if reply_log else {},
    )
    return run_workflow_by_model(inputs, Outputs.at(spark, output_dir), thresholds)
