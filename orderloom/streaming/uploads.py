"""Streaming jobs that process incoming uploads and maintain hourly upload counts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.dates import utc_day, utc_hour
from orderloom.operators.intake import classify_uploads, replace_content_with_size
from orderloom.operators.matching import DEFAULT_THRESHOLDS, MATCHED, REVIEW, Thresholds
from orderloom.operators.orders import HEADER_FIELDS
from orderloom.operators.skew import build_key_filter
from orderloom.plans.documents import (
    export_accepted,
    export_orders,
    run_stages,
    unrecognised_uploads,
)
from orderloom.sinks.exports import MatchedCsvExport, OrdersJsonExport
from orderloom.sinks.outputs import Outputs
from orderloom.sources.inputs import Inputs
from orderloom.streaming.landing import Landing, deduplicate_stream
from orderloom.workspace import run_concurrently


def _read_new_uploads(landing: Landing) -> DataFrame:
    return classify_uploads(
        deduplicate_stream(
            replace_content_with_size(landing.deliveries("uploads")), ["doc_id"]
        )
    )


def _filter_inputs_for_uploads(uploads_df: DataFrame, inputs: Inputs) -> Inputs:
    """Filter the inputs to the uploads' documents and catalogs, so that scans can skip unrelated files."""
    doc_filter = build_key_filter(uploads_df, "doc_id")
    catalog_filter = build_key_filter(uploads_df, "catalog_id")
    filters = {
        "ocr_pages": doc_filter,
        "text_lines": doc_filter,
        "catalog_rows": catalog_filter,
    }
    return inputs.using(
        **{
            name: key_filter(inputs.deliveries(name))
            for name, key_filter in filters.items()
        }
    )


def stream_orders(
    landing: Landing,
    inputs: Inputs,
    outputs: Outputs,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> StreamingQuery:
    """Run the workflow on each new upload. Its OCR text must already be in ``inputs``.

    Each micro-batch appends its orders to the JSON export and its accepted items to the CSV export. It then
    commits one partition of ``arrivals`` containing its accepted items, review items and rejects. A batch never
    reads or rewrites the output of earlier batches, and committed batches are skipped after a restart.
    """
    batches = outputs.batches("arrivals")

    def process_batch(uploads_df: DataFrame, batch_id: int) -> None:
        if batch_id in batches:
            return
        stage_outputs = Outputs.at(outputs.spark, None)
        processed = run_stages(
            uploads_df,
            _filter_inputs_for_uploads(uploads_df, inputs),
            stage_outputs,
            thresholds,
        )
        results = {
            "arrivals/accepted_items": processed.lines.where(F.col("route") == MATCHED),
            "arrivals/review_items": processed.lines.where(F.col("route") == REVIEW),
            "arrivals/refused_uploads": uploads_df.where("reason IS NOT NULL"),
            "arrivals/unrecognised_uploads": unrecognised_uploads(
                processed, uploads_df
            ),
            "arrivals/rejected_tables": stage_outputs["rejects/tables"].read(),
            "arrivals/rejected_rows": stage_outputs["rejects/rows"].read(),
        }
        with batches.adding(batch_id) as batch:
            run_concurrently(
                outputs.spark,
                lambda: export_orders(processed, uploads_df, outputs, batch_id),
                lambda: export_accepted(processed, outputs, batch_id),
                *(
                    partial(outputs[name].write, df, batch)
                    for name, df in results.items()
                ),
            )

    return landing.start("orders", _read_new_uploads(landing), process_batch, outputs)


def read_streamed_items(outputs: Outputs) -> DataFrame:
    """Read all accepted and review items written by ``stream_orders``."""
    return (
        outputs["arrivals/accepted_items"]
        .read()
        .union(outputs["arrivals/review_items"].read())
    )


def read_exported_orders(outputs: Outputs) -> DataFrame:
    """Read the orders in the JSON export, adding each order's row count in the CSV export as ``csv_rows``."""
    counts_df = (
        MatchedCsvExport.under(outputs)
        .read()
        .groupBy("doc_id")
        .agg(F.count("*").alias("csv_rows"))
    )
    orders_df = (
        OrdersJsonExport.under(outputs)
        .read()
        .select("doc_id", "mode", "prices", *HEADER_FIELDS, "items")
    )
    return orders_df.join(counts_df, "doc_id", "left").fillna(0, ["csv_rows"])


def stream_intake_counts(landing: Landing, outputs: Outputs) -> StreamingQuery:
    """Upsert upload counts and bytes per UTC hour into ``intake/hourly_counts``, by mode or rejection reason."""
    counts_df = (
        _read_new_uploads(landing)
        .groupBy(
            utc_day("received_at").alias("upload_day"),
            utc_hour("received_at").alias("upload_hour"),
            F.coalesce("mode", "reason").alias("outcome"),
        )
        .agg(F.count("*").alias("doc_count"), F.sum("size_bytes").alias("total_bytes"))
    )
    table = outputs["intake/hourly_counts"]
    return landing.start(
        "intake_counts",
        counts_df,
        lambda updates_df, _: table.upsert(updates_df),
        outputs,
    )
