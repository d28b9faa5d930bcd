"""Notice queues for items and orders that need manual review.

Enqueueing is idempotent, and notices that no longer apply are removed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.skew import join_skewed
from orderloom.sinks.outputs import Outputs


def enqueue_item_notices(
    items_df: DataFrame, headers_df: DataFrame, outputs: Outputs
) -> DataFrame:
    """Sync the queue to one notice per item routed to review, and return the full queue."""
    message = F.concat_ws(
        " ",
        F.format_string("Order %s, item %s needs review.", "doc_id", "idx"),
        F.concat(F.lit("Ordered: "), "original_input", F.lit(".")),
        F.concat(
            F.lit("Closest product: "),
            "matched_name",
            F.format_string(" (score %.2f).", "match_score"),
        ),
    )
    review_df = join_skewed(
        items_df.where("route = 'review'"),
        headers_df.select("doc_id", "customer_name"),
        ["doc_id"],
    )
    return outputs["review/item_notices"].sync(review_df.withColumn("message", message))


def enqueue_order_notices(
    orders_df: DataFrame, causes: Sequence[str], outputs: Outputs
) -> DataFrame:
    """Replace the queued notices for ``causes`` with the given ``doc_id, cause`` rows, and return the full queue."""
    message = F.format_string(
        "Order %s needs review: %s.", "doc_id", F.translate("cause", "_", " ")
    )
    return outputs["review/order_notices"].sync(
        orders_df.withColumn("message", message), F.col("cause").isin(*causes)
    )
