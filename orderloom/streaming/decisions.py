"""Streaming job that maintains the current review decision for each item."""

from pyspark.sql.streaming import StreamingQuery

from orderloom.operators.review import current_decisions
from orderloom.sinks.outputs import Outputs
from orderloom.streaming.landing import Landing, deduplicate_stream


def stream_review_decisions(landing: Landing, outputs: Outputs) -> StreamingQuery:
    """Upsert into ``review/current_decisions``. A late-arriving older decision never overwrites a newer one."""
    latest_df = current_decisions(
        deduplicate_stream(landing.deliveries("review_decisions"), ["decision_id"])
    )
    table = outputs["review/current_decisions"]
    return landing.start(
        "review_decisions",
        latest_df,
        lambda updates_df, _: table.upsert(updates_df),
        outputs,
    )
