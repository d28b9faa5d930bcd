"""Streaming job that maintains each order's total and review counts from incoming order lines."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderloom.operators.lines import cast_amount_cells
from orderloom.operators.matching import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    match_lines,
    route_items,
)
from orderloom.operators.orders import order_totals
from orderloom.schemas import LINE_KEY
from orderloom.sinks.outputs import Outputs
from orderloom.sources.inputs import Inputs
from orderloom.streaming.landing import StreamingQueryChain, Landing, deduplicate_stream


def stream_order_totals(
    landing: Landing,
    inputs: Inputs,
    outputs: Outputs,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> StreamingQueryChain:
    """Match new lines against the catalogs in ``inputs`` and aggregate them by order into ``orders/totals``.

    The first query deduplicates and matches the lines, then commits them to ``matched/lines``. The second
    aggregates them in streaming state, one small row per order, and upserts the orders that have changed.
    Running totals are never read back from the table, so results do not depend on micro-batch boundaries.
    """
    batches = outputs.batches("matched")
    matched_table = outputs["matched/lines"]
    totals_table = outputs["orders/totals"]

    def match_batch(lines_df: DataFrame, batch_id: int) -> None:
        if batch_id not in batches:
            items_df = route_items(
                match_lines(lines_df, inputs.read("catalog_rows"), thresholds),
                thresholds,
            )
            with batches.adding(batch_id) as batch:
                matched_table.write(items_df, batch)

    def start_totals_query(items_df: DataFrame) -> StreamingQuery:
        return landing.start(
            "order_sums",
            order_totals(items_df),
            lambda updates_df, _: totals_table.upsert(updates_df),
            outputs,
        )

    lines_df = cast_amount_cells(landing.deliveries("raw_lines")).select(
        *LINE_KEY, "catalog_id", "name", "price"
    )
    match_query = landing.start(
        "line_matches", deduplicate_stream(lines_df, LINE_KEY), match_batch, outputs
    )
    return landing.follow(match_query, matched_table, start_totals_query)
