"""Jobs that queue low-confidence items and orders for human review and apply the resulting decisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.matching import DEFAULT_THRESHOLDS, Thresholds
from orderloom.operators.orders import attach_header, resolve_order_status
from orderloom.operators.review import (
    apply_decisions,
    rebuild_orders,
    find_orphaned_decisions,
)
from orderloom.plans.headers import read_order_headers
from orderloom.plans.load import order_totals
from orderloom.plans.match import build_routed_items
from orderloom.schemas import REVIEWED_ORDER_SCHEMA
from orderloom.sinks.exports import OrdersJsonExport
from orderloom.sinks.notices import enqueue_item_notices, enqueue_order_notices
from orderloom.sinks.outputs import Outputs
from orderloom.sources.inputs import Inputs
from orderloom.workspace import run_concurrently


def build_reviewed_items(
    inputs: Inputs, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the routed items with all review decisions applied."""
    return apply_decisions(
        build_routed_items(inputs, thresholds), inputs.deliveries("review_decisions")
    )


def write_review_queue(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Enqueue a notice for each low-score item that has none yet, withdraw stale notices, and return the queue."""
    inputs = Inputs(spark, input_dir)
    return enqueue_item_notices(
        build_routed_items(inputs, thresholds),
        read_order_headers(inputs),
        Outputs.at(spark, output_dir),
    )


def merge_decisions(decisions: DataFrame, outputs: Outputs) -> DataFrame:
    """Upsert the stored item states from the full ``decisions`` log, and return them.

    Only buckets containing items whose effective decision has changed are rewritten. Decisions for
    unknown items are saved as rejects.
    """
    state_table = outputs["review/item_states"]
    pre_review_columns = (
        "route",
        "matched_id AS product_id",
        "ordered_quantity AS quantity",
    )
    items = state_table.read().selectExpr(
        "doc_id", "idx", *pre_review_columns, "decision_id AS applied_id"
    )
    run_concurrently(
        outputs.spark,
        lambda: state_table.upsert(
            apply_decisions(items, decisions).where("NOT (decision_id <=> applied_id)")
        ),
        lambda: outputs["rejects/decisions"].replace(
            find_orphaned_decisions(decisions, items)
        ),
    )
    return state_table.read()


def apply_review_decisions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Sync the stored items with the current lines, matches and decisions, and return each item's state.

    Only changed buckets are rewritten. Decisions for unknown items are saved as rejects. If only the
    decisions have changed, ``merge_decisions`` gives the same result without recomputing the matches.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs.at(spark, output_dir)
    states = outputs["review/item_states"].sync(
        build_reviewed_items(inputs, thresholds)
    )
    outputs["rejects/decisions"].replace(
        find_orphaned_decisions(inputs.read("review_decisions"), states)
    )
    return states.select(
        "doc_id", "idx", "state", "product_id", "quantity", "decision_id"
    )


def release_reviewed_orders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Rebuild orders with review decisions applied, export the released orders and record the rest as withheld.

    An order is ``held`` while an item awaits review, ``cancelled`` if every item was dropped, and
    otherwise ``released``. A rerun overwrites the export, so later lines or decisions can remove an order from it.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs.at(spark, output_dir)
    rebuilt = rebuild_orders(
        build_reviewed_items(inputs, thresholds), inputs.read("catalog_rows")
    )
    orders = outputs["orders/reviewed"].replace(
        attach_header(rebuilt, read_order_headers(inputs))
    )
    export = OrdersJsonExport(
        spark,
        outputs.path("exports/released_orders"),
        f"doc_id bigint, {REVIEWED_ORDER_SCHEMA}",
    )
    run_concurrently(
        spark,
        lambda: export.write(orders.where("outcome = 'released'")),
        lambda: outputs["review/withheld_orders"].replace(
            orders.where("outcome != 'released'")
        ),
    )
    return orders


def pending_if_unmatched(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Mark orders with no accepted items as pending and queue them for review."""
    outputs = Outputs.at(spark, output_dir)
    resolved_orders = resolve_order_status(
        order_totals(spark, input_dir, thresholds),
        read_order_headers(Inputs(spark, input_dir)),
    )
    statuses = outputs["orders/status"].replace(resolved_orders)
    cause = "nothing_matched"
    enqueue_order_notices(
        statuses.where("unmatched").withColumn("cause", F.lit(cause)), [cause], outputs
    )
    return statuses
