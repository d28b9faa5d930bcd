"""Jobs that resume uploads from their last saved stage and detect uploads that produce no lines."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.cleaning import (
    clean_fragments,
    clean_table_rows,
    with_catalog_id,
)
from orderloom.operators.goods_text import get_non_blank_fragments
from orderloom.operators.headers import PENDING
from orderloom.operators.intake import PDF, PHOTO
from orderloom.operators.lines import type_lines
from orderloom.operators.matching import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    match_lines,
    route_items,
)
from orderloom.operators.orders import order_totals
from orderloom.operators.pages import html_table_rows
from orderloom.operators.skew import join_skewed
from orderloom.operators.tables import rejected_rows
from orderloom.plans.intake import read_admitted_uploads
from orderloom.plans.table_lines import build_named_rows
from orderloom.schemas import ORDER_ITEM_SCHEMA
from orderloom.sinks.notices import enqueue_order_notices
from orderloom.sinks.outputs import Outputs
from orderloom.sources.inputs import Inputs
from orderloom.workspace import materialize, run_concurrently

# Saved stages as (name, input table, applicable upload modes), latest stage first.
_STAGES = (
    ("lines", "raw_lines", (PDF, PHOTO)),
    ("rows", "raw_rows", (PDF, PHOTO)),
    ("pages", "ocr_pages", (PDF,)),
    ("text", "text_lines", (PHOTO,)),
)


def _with_resume_stage(uploads: DataFrame, inputs: Inputs) -> DataFrame:
    """Add ``resumed_from``: the latest stage with saved data for the document, or ``none``."""
    stage_dfs = [
        inputs.deliveries(table).selectExpr("doc_id", f"'{stage}' AS stage")
        for stage, table, _ in _STAGES
    ]
    saved_stages = reduce(DataFrame.union, stage_dfs).groupBy("doc_id")
    saved_stages = saved_stages.agg(
        *(
            F.expr(f"bool_or(stage = '{stage}') AS in_{stage}")
            for stage, _, _ in _STAGES
        )
    )
    stage_exprs = [
        F.when(F.col(f"in_{stage}") & F.col("mode").isin(*modes), stage)
        for stage, _, modes in _STAGES
    ]
    latest_stage = F.coalesce(*stage_exprs, F.lit("none")).alias("resumed_from")
    return materialize(
        uploads.join(saved_stages, "doc_id", "left").select(
            *uploads.columns, latest_stage
        )
    )


def _read_stage_rows(stage: str, documents: DataFrame, inputs: Inputs) -> DataFrame:
    """Read a stage's input table, filtered to the documents that resume from that stage."""
    [table] = [table for name, table, _ in _STAGES if name == stage]
    return inputs.read(table, documents.where(F.col("resumed_from") == stage))


def _build_named_table_rows(documents: DataFrame, inputs: Inputs) -> DataFrame:
    extracted_rows = materialize(
        html_table_rows(_read_stage_rows("pages", documents, inputs))
    )
    return materialize(
        build_named_rows(
            _read_stage_rows("rows", documents, inputs).unionByName(extracted_rows)
        )
    )


def _write_finished_batch(
    documents: DataFrame,
    inputs: Inputs,
    outputs: Outputs,
    thresholds: Thresholds,
    batch: str,
) -> None:
    """Write the documents' orders, items and rejected rows to an uncommitted batch of ``finished``."""
    catalog = inputs.read("catalog_rows")
    variants = inputs.read("text_variants")

    def materialize_lines(lines: DataFrame) -> DataFrame:
        return materialize(
            lines.select("doc_id", "idx", "catalog_id", "name", "quantity", "price")
        )

    def process_table_rows() -> DataFrame:
        named_rows = _build_named_table_rows(documents, inputs)
        outputs["finished/rejected_rows"].write(rejected_rows(named_rows), batch)
        return materialize_lines(
            clean_table_rows(named_rows, documents, catalog, variants)
        )

    line_dfs = run_concurrently(
        inputs.spark,
        process_table_rows,
        lambda: materialize_lines(
            with_catalog_id(
                clean_fragments(_read_stage_rows("text", documents, inputs), variants),
                documents,
            )
        ),
        lambda: materialize_lines(
            type_lines(_read_stage_rows("lines", documents, inputs))
        ),
    )
    items = route_items(
        match_lines(reduce(DataFrame.union, line_dfs), catalog, thresholds), thresholds
    )
    totals = order_totals(
        outputs["finished/items"].write(items, batch)
    ).withColumnRenamed("line_count", "item_count")
    outputs["finished/orders"].write(
        documents.join(totals, "doc_id", "left").fillna(0), batch
    )


def resume_stage(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    num_batches: int = 1,
) -> DataFrame:
    """Process all admitted uploads that are not yet finished, and return the finished orders table.

    The work is split into ``num_batches`` batches, so an interruption loses at most one. Each batch writes its orders,
    items and rejected rows to one partition of ``finished``. Committing the partition marks its documents as done.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs.at(spark, output_dir)
    finished_orders = outputs["finished/orders"]
    batches = outputs.batches("finished")
    uploads = read_admitted_uploads(inputs).select("doc_id", "catalog_id", "mode")
    pending = _with_resume_stage(
        uploads.join(finished_orders.read(), "doc_id", "left_anti"), inputs
    )
    for batch_index in range(num_batches):
        documents = pending.where(
            F.pmod(F.xxhash64("doc_id"), F.lit(num_batches)) == batch_index
        )
        if not documents.isEmpty():
            with batches.adding(len(batches)) as batch:
                _write_finished_batch(documents, inputs, outputs, thresholds, batch)
    return finished_orders.read()


def blank_orders(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each admitted upload that produces no lines as an empty, pending order, and queue it for review.

    If all of a blank order's table rows were rejected, they are saved with their rejection reasons.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs.at(spark, output_dir)
    documents = _with_resume_stage(
        read_admitted_uploads(inputs).select("doc_id", "mode", "size_bytes"), inputs
    )
    named_rows = _build_named_table_rows(documents, inputs)
    line_sources = [
        documents.where("resumed_from = 'lines'"),
        named_rows.where("reason IS NULL"),
        get_non_blank_fragments(
            _read_stage_rows("text", documents, inputs), inputs.read("text_variants")
        ),
    ]
    non_blank_doc_ids = reduce(
        DataFrame.union, (df.select("doc_id") for df in line_sources)
    ).distinct()
    empty_orders = documents.join(non_blank_doc_ids, "doc_id", "left_anti").selectExpr(
        "doc_id",
        "mode",
        """CASE WHEN size_bytes = 0 THEN 'empty_file' WHEN resumed_from = 'none' THEN 'nothing_recognised'
                ELSE 'no_lines' END AS cause""",
        "0D AS prices",
        f"'{PENDING}' AS status",
        f"CAST(array() AS array<struct<{ORDER_ITEM_SCHEMA}>>) AS items",
    )
    saved_orders = outputs["orders/blank"].replace(empty_orders)
    rejects = join_skewed(
        rejected_rows(named_rows),
        saved_orders.select("doc_id"),
        ["doc_id"],
        "left_semi",
    )
    run_concurrently(
        spark,
        lambda: enqueue_order_notices(
            saved_orders, ("empty_file", "nothing_recognised", "no_lines"), outputs
        ),
        lambda: outputs["rejects/blank_order_rows"].replace(rejects),
    )
    return saved_orders.select("doc_id", "mode", "cause")
