"""Load stage: assemble matched lines into orders, then store and export them."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators import orders
from orderloom.operators.intake import classify_uploads
from orderloom.operators.lines import cast_amount_cells, type_lines
from orderloom.operators.matching import (
    DEFAULT_THRESHOLDS,
    MATCHED,
    Thresholds,
    attach_name_matches,
)
from orderloom.plans.headers import read_order_headers
from orderloom.plans.match import fuzzy_match, compute_name_matches, build_routed_items
from orderloom.sinks.exports import MatchedCsvExport, OrdersJsonExport
from orderloom.sinks.outputs import Outputs
from orderloom.sources.inputs import Inputs
from orderloom.workspace import materialize

# By default, the order tables are populated in two incremental loads split at this timestamp.
LOAD_CUTOFFS = (datetime(2025, 4, 15, tzinfo=UTC),)


def save_orders(
    lines: DataFrame, matches: DataFrame, headers: DataFrame, outputs: Outputs
) -> DataFrame:
    """Assemble and save nested orders from separately stored typed lines, line matches and headers."""
    return outputs["orders/nested"].replace(
        orders.assemble_orders(orders.attach_matches(lines, matches), headers)
    )


def assemble_orders(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match the lines and save them with their header as one nested order per document.

    Use ``save_orders`` if the matches are already stored.
    """
    inputs = Inputs(spark, input_dir)
    nested_orders = orders.assemble_orders(
        build_routed_items(inputs), read_order_headers(inputs)
    )
    return Outputs.at(spark, output_dir)["orders/nested"].replace(nested_orders)


def attach_matches(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the match stage, then join each saved match to its line's index and quantity."""
    lines = type_lines(Inputs(spark, input_dir).read("raw_lines"))
    items = orders.attach_matches(lines, fuzzy_match(spark, input_dir, output_dir))
    return items.select("doc_id", "idx", *orders.ITEM_FIELDS)


def attach_header(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each order's total to its header fields, without running the match stage."""
    inputs = Inputs(spark, input_dir)
    return orders.attach_header(
        orders.sum_order_amounts(cast_amount_cells(inputs.read("raw_lines"))),
        read_order_headers(inputs),
    )


def order_totals(
    spark: SparkSession, input_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each order's total and the counts of lines that match the catalog, need review or are flagged."""
    return orders.order_totals(
        build_routed_items(Inputs(spark, input_dir), thresholds, indexed=False)
    )


def explode_items(
    spark: SparkSession,
    input_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    orders_dir: str | None = None,
) -> DataFrame:
    """Return one row for each accepted or low-score item of each order.

    If ``orders_dir`` (the output directory of ``assemble_orders``) is given, explode the orders stored there.
    Otherwise, index the matched lines directly, without collecting an order into a single row.
    """
    if orders_dir:
        return orders.explode_items(
            Outputs(spark, orders_dir)["orders/nested"].read(), thresholds
        )
    inputs = Inputs(spark, input_dir)
    items = build_routed_items(inputs, thresholds).select(
        "doc_id", "idx", "route", *orders.ITEM_FIELDS
    )
    return orders.build_flat_items(materialize(items), read_order_headers(inputs))


def write_orders_json(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each order as one JSON object, and read the export back."""
    inputs = Inputs(spark, input_dir)
    export = OrdersJsonExport.under(Outputs.at(spark, output_dir))
    nested_orders = orders.assemble_orders(
        build_routed_items(inputs), read_order_headers(inputs)
    )
    export.write(
        orders.with_upload_metadata(
            nested_orders, classify_uploads(inputs.read("uploads"))
        )
    )
    return export.read().selectExpr(
        "doc_id", "file_stem", "size(items) AS item_count", "prices", "order_json"
    )


def write_matched_csv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Export the accepted items as CSV, and read the export back."""
    export = MatchedCsvExport.under(Outputs.at(spark, output_dir))
    columns = ("doc_id", *orders.ITEM_FIELDS, "idx")
    accepted_items = build_routed_items(Inputs(spark, input_dir), thresholds).where(
        F.col("route") == MATCHED
    )
    export.write(materialize(accepted_items.select(*columns)))
    return export.read().select(*columns)


def _count_items(items: DataFrame) -> DataFrame:
    return items.groupBy("doc_id").agg(F.count("*").alias("item_count"))


def upsert_orders(
    lines: DataFrame,
    matches: DataFrame,
    headers: DataFrame,
    outputs: Outputs,
    load_no: int,
) -> None:
    """Upsert complete orders built from ``lines`` and their name ``matches``.

    Only the affected buckets are rewritten. All of an order's existing items are replaced, so an order
    that shrinks leaves no stale items. Items are written before their order header, so a partially
    failed load is safe to rerun.
    """
    items = attach_name_matches(type_lines(lines), matches)
    items = outputs["orders/items"].upsert(
        items, replacing=lines.select("doc_id").distinct()
    )
    updated_headers = orders.attach_header(
        orders.sum_order_amounts(items), headers
    ).withColumn("last_load", F.lit(load_no))

    def merge_headers(existing: DataFrame) -> DataFrame:
        with_first_load = updated_headers.join(
            existing.select("doc_id", "first_load"), "doc_id", "left"
        ).fillna(load_no, ["first_load"])
        return existing.join(
            items.select("doc_id").distinct(), "doc_id", "left_anti"
        ).unionByName(with_first_load)

    outputs["orders/heads"].rewrite(items, merge_headers)


def write_orders_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime] = LOAD_CUTOFFS,
) -> DataFrame:
    """Incrementally load the order and item tables, splitting lines into loads by ``saved_at`` at the ``cutoffs``.

    Each load rebuilds every affected order from all of its lines up to and including that load.
    Orders already written by a later load are skipped.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs.at(spark, output_dir)
    matches = materialize(compute_name_matches(inputs))
    headers = read_order_headers(inputs)
    line_load_no = sum(
        (F.col("saved_at") >= cutoff).cast("int") for cutoff in cutoffs
    ) + F.lit(1)
    for load_no in range(1, len(cutoffs) + 2):
        affected_doc_ids = (
            inputs.deliveries("raw_lines")
            .where(line_load_no == load_no)
            .select("doc_id")
            .distinct()
        )
        newer_orders = (
            outputs["orders/heads"].read().where(F.col("last_load") > load_no)
        )
        lines = inputs.read(
            "raw_lines",
            materialize(affected_doc_ids.join(newer_orders, "doc_id", "left_anti")),
        )
        upsert_orders(
            lines.where(line_load_no <= load_no), matches, headers, outputs, load_no
        )
    item_counts = _count_items(outputs["orders/items"].read())
    return (
        outputs["orders/heads"]
        .read()
        .join(item_counts, "doc_id", "left")
        .select(
            "doc_id",
            *orders.HEADER_FIELDS,
            "prices",
            "item_count",
            "first_load",
            "last_load"
        )
    )
