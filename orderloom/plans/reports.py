"""Reports for purchasing, accounting and pipeline operations."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import reports
from orderloom.operators.lines import cast_amount_cells
from orderloom.operators.matching import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    attach_name_matches,
    route_items,
)
from orderloom.operators.orders import resolve_order_status
from orderloom.operators.tables import unfold_rows
from orderloom.operators.validation import triage_rows
from orderloom.plans.headers import read_order_headers
from orderloom.plans.load import order_totals
from orderloom.plans.match import compute_name_matches, build_routed_items
from orderloom.plans.review import build_reviewed_items
from orderloom.plans.table_lines import build_named_rows
from orderloom.sources.inputs import Inputs
from orderloom.workspace import materialize


def _build_routed_names(inputs: Inputs, thresholds: Thresholds) -> DataFrame:
    name_counts = reports.count_name_usage(inputs.read("raw_lines"))
    return route_items(
        attach_name_matches(name_counts, compute_name_matches(inputs), thresholds),
        thresholds,
    )


def product_demand(
    spark: SparkSession, input_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Report the weekly quantity and amount ordered per product, with review decisions applied."""
    inputs = Inputs(spark, input_dir)
    items = build_reviewed_items(inputs, thresholds)
    return reports.summarize_product_demand(
        items, read_order_headers(inputs), inputs.read("text_variants")
    )


def customer_order_summary(
    spark: SparkSession, input_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Report the order count, amount ordered and amount pending per customer and month."""
    totals = order_totals(spark, input_dir, thresholds)
    return reports.summarize_customer_orders(
        resolve_order_status(totals, read_order_headers(Inputs(spark, input_dir)))
    )


def match_quality_report(
    spark: SparkSession, input_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Report the match quality of ordered names per catalog."""
    return reports.summarize_match_quality(
        _build_routed_names(Inputs(spark, input_dir), thresholds)
    )


def threshold_sweep(spark: SparkSession, input_dir: str, step: int = 5) -> DataFrame:
    """Compare review workload with wrongly accepted items at each candidate review threshold."""
    items = build_reviewed_items(Inputs(spark, input_dir)).select(
        "doc_id", "state", "match_score"
    )
    return reports.threshold_sweep(materialize(items), step)


def top_unmatched_names(
    spark: SparkSession,
    input_dir: str,
    count: int = 10,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the names most often routed to review, per catalog."""
    return reports.get_top_unmatched_names(
        _build_routed_names(Inputs(spark, input_dir), thresholds), count
    )


def code_name_conflicts(
    spark: SparkSession, input_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return accepted items whose printed code refers to a different product than the one matched by name."""
    inputs = Inputs(spark, input_dir)
    return reports.find_code_name_conflicts(
        build_routed_items(inputs, thresholds), inputs.read("catalog_rows")
    )


def subtotal_mismatches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return orders whose total includes subtotals that differ from quantity times unit price."""
    return reports.find_subtotal_mismatches(Inputs(spark, input_dir).read("raw_lines"))


def repair_load_daily(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the daily data quality of extracted tables and the number of model calls needed to repair them."""
    inputs = Inputs(spark, input_dir)
    named_rows = materialize(build_named_rows(inputs.read("raw_rows")).drop("cells"))
    outcomes = triage_rows(unfold_rows(named_rows)).unionByName(
        named_rows.where("reason IS NOT NULL"), allowMissingColumns=True
    )
    return reports.summarize_repair_workload(
        inputs.deliveries("raw_rows"), outcomes, inputs.read("uploads")
    )


def review_backlog(
    spark: SparkSession, input_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Report the review backlog and decision turnaround time per catalog."""
    review_items = build_reviewed_items(Inputs(spark, input_dir), thresholds).where(
        "route = 'review'"
    )
    return reports.review_backlog(
        materialize(
            review_items.select(
                "catalog_id", "route", "state", "saved_at", "decided_at"
            )
        )
    )


def approx_catalog_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate line statistics per catalog, for sizing a large run."""
    return reports.profile_catalogs(
        cast_amount_cells(Inputs(spark, input_dir).read("raw_lines"))
    )
